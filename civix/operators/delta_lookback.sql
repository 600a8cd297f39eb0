-- Change rows after 2024-04-01 minus seven days.
SELECT version, changed_at, table_name, person_id, op FROM changes
WHERE changed_at > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 7 DAY
