-- Upserts and deletes for every person in the change feed (since version 0).
WITH ex AS (
    WITH dep AS (
    SELECT person_id, count(*) AS n FROM dependents GROUP BY person_id
)
SELECT p.person_id,
    CAST(a.upn AS VARCHAR) AS upn,
    nullif(trim(p.first_name, ' '), '') AS first_name,
    nullif(trim(concat_ws(' ', nullif(trim(p.second_name, ' '), ''), nullif(trim(p.third_name, ' '), '')), ' '), '') AS middle_names,
    nullif(trim(p.surname, ' '), '') AS surname,
    nullif(trim(concat_ws(', ',
        CASE WHEN trim(a.line_1, ' ') <> '' AND NOT starts_with(upper(trim(a.line_1, ' ')), 'NO ADDRESS') THEN a.line_1 END,
        CASE WHEN trim(a.line_2, ' ') <> '' THEN a.line_2 END,
        CASE WHEN trim(a.line_3, ' ') <> '' THEN a.line_3 END,
        CASE WHEN trim(a.line_4, ' ') <> '' THEN a.line_4 END,
        CASE WHEN trim(a.postcode, ' ') <> '' THEN a.postcode END), ' '), '') AS address,
    nullif(nullif(upper(replace(p.nino, ' ', '')), 'UNKNOWN'), '') AS nino,
    strftime(p.dob, '%d/%m/%Y') AS dob,
    nullif(trim(translate(n.case_notes, chr(13) || chr(10) || chr(9), '   '), ' '), '') AS case_notes,
    CAST(CAST(r.debt AS DECIMAL(18, 0)) AS DECIMAL(18, 2)) AS arrears,
    CAST(CAST(r.credit AS DECIMAL(18, 0)) AS DECIMAL(18, 2)) AS credit,
    CAST(coalesce(dep.n, 0) AS BIGINT) AS num_dependents,
    CASE
        WHEN lower(nullif(trim(p.gender, ' '), '')) IN ('m', 'male') THEN 'M'
        WHEN lower(nullif(trim(p.gender, ' '), '')) IN ('f', 'female') THEN 'F'
        WHEN lower(nullif(trim(p.gender, ' '), '')) IN ('o', 'other') THEN 'O'
        ELSE 'X'
    END AS gender
FROM person p
LEFT JOIN address a ON a.person_id = p.person_id
LEFT JOIN arrears r ON r.person_id = p.person_id
LEFT JOIN case_notes n ON n.person_id = p.person_id
LEFT JOIN dep ON dep.person_id = p.person_id
WHERE p.dob IS NOT NULL AND a.upn IS NOT NULL
), changed AS (SELECT DISTINCT person_id FROM changes WHERE version > 0)
SELECT ex.person_id, 'upsert' AS op, upn, first_name, middle_names, surname, address, nino, dob, case_notes,
       arrears, credit, num_dependents, gender
FROM ex JOIN changed USING (person_id)
UNION ALL
SELECT c.person_id, 'delete', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM changed c WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.person_id = c.person_id)
