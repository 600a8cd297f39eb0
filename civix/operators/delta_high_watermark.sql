-- Change rows strictly after 2024-04-01 with the largest changed_at among them.
WITH r AS (SELECT * FROM changes WHERE changed_at > TIMESTAMP '2024-04-01 00:00:00')
SELECT version, changed_at, table_name, person_id, op, (SELECT max(changed_at) FROM r) AS next_mark FROM r
