-- Key, reference, null and length violations of the five source tables.
WITH pk AS (
    SELECT 'person' AS table_name, CAST(person_id AS VARCHAR) AS key_value, count(*) AS n FROM person WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
    UNION ALL SELECT 'address', CAST(person_id AS VARCHAR), count(*) FROM address WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
    UNION ALL SELECT 'arrears', CAST(person_id AS VARCHAR), count(*) FROM arrears WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
    UNION ALL SELECT 'case_notes', CAST(person_id AS VARCHAR), count(*) FROM case_notes WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
    UNION ALL SELECT 'dependents', CAST(id AS VARCHAR), count(*) FROM dependents WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
),
fk AS (
    SELECT 'address' AS table_name, CAST(person_id AS VARCHAR) AS key_value, count(*) AS n FROM address c
        WHERE person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = c.person_id) GROUP BY person_id
    UNION ALL SELECT 'arrears', CAST(person_id AS VARCHAR), count(*) FROM arrears c
        WHERE person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = c.person_id) GROUP BY person_id
    UNION ALL SELECT 'case_notes', CAST(person_id AS VARCHAR), count(*) FROM case_notes c
        WHERE person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = c.person_id) GROUP BY person_id
    UNION ALL SELECT 'dependents', CAST(person_id AS VARCHAR), count(*) FROM dependents c
        WHERE person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = c.person_id) GROUP BY person_id
),
nn AS (
    SELECT 'person' AS table_name, count(*) AS n FROM person WHERE person_id IS NULL
    UNION ALL SELECT 'address', count(*) FROM address WHERE person_id IS NULL
    UNION ALL SELECT 'arrears', count(*) FROM arrears WHERE person_id IS NULL
    UNION ALL SELECT 'case_notes', count(*) FROM case_notes WHERE person_id IS NULL
    UNION ALL SELECT 'dependents', count(*) FROM dependents WHERE id IS NULL OR person_id IS NULL
),
len AS (
    SELECT 'person' AS table_name, 'max_length:first_name' AS rule, CAST(person_id AS VARCHAR) AS key_value FROM person WHERE length(first_name) > 50
    UNION ALL SELECT 'person', 'max_length:second_name', CAST(person_id AS VARCHAR) FROM person WHERE length(second_name) > 50
    UNION ALL SELECT 'person', 'max_length:third_name', CAST(person_id AS VARCHAR) FROM person WHERE length(third_name) > 50
    UNION ALL SELECT 'person', 'max_length:surname', CAST(person_id AS VARCHAR) FROM person WHERE length(surname) > 50
    UNION ALL SELECT 'person', 'max_length:nino', CAST(person_id AS VARCHAR) FROM person WHERE length(nino) > 15
    UNION ALL SELECT 'person', 'max_length:gender', CAST(person_id AS VARCHAR) FROM person WHERE length(gender) > 9
    UNION ALL SELECT 'address', 'max_length:line_1', CAST(person_id AS VARCHAR) FROM address WHERE length(line_1) > 50
    UNION ALL SELECT 'address', 'max_length:line_2', CAST(person_id AS VARCHAR) FROM address WHERE length(line_2) > 50
    UNION ALL SELECT 'address', 'max_length:line_3', CAST(person_id AS VARCHAR) FROM address WHERE length(line_3) > 50
    UNION ALL SELECT 'address', 'max_length:line_4', CAST(person_id AS VARCHAR) FROM address WHERE length(line_4) > 50
    UNION ALL SELECT 'address', 'max_length:postcode', CAST(person_id AS VARCHAR) FROM address WHERE length(postcode) > 9
    UNION ALL SELECT 'case_notes', 'max_length:case_notes', CAST(person_id AS VARCHAR) FROM case_notes WHERE length(case_notes) > 7000
    UNION ALL SELECT 'dependents', 'max_length:name', CAST(id AS VARCHAR) FROM dependents WHERE length(name) > 50
)
SELECT table_name, 'primary_key' AS rule, key_value, n::BIGINT AS n FROM pk
UNION ALL SELECT table_name, 'foreign_key', key_value, n::BIGINT FROM fk
UNION ALL SELECT table_name, 'not_null', NULL, n::BIGINT FROM nn WHERE n > 0
UNION ALL SELECT table_name, rule, key_value, count(*)::BIGINT FROM len GROUP BY table_name, rule, key_value
