-- The delivery file's numbered lines: header first, then data lines by UPN text and line.
WITH ex AS (
    WITH dep AS (
        SELECT person_id, count(*) AS n FROM dependents GROUP BY person_id
    )
    SELECT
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
),
lines AS (
    SELECT 1 AS ord, upn, CASE WHEN contains(replace(replace(coalesce(CAST(upn AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(upn AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(upn AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(upn AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(first_name AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(first_name AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(first_name AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(first_name AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(middle_names AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(middle_names AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(middle_names AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(middle_names AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(surname AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(surname AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(surname AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(surname AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(address AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(address AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(address AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(address AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(nino AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(nino AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(nino AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(nino AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(dob AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(dob AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(dob AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(dob AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(case_notes AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(case_notes AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(case_notes AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(case_notes AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(arrears AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(arrears AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(arrears AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(arrears AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(credit AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(credit AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(credit AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(credit AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(num_dependents AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(num_dependents AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(num_dependents AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(num_dependents AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END || '|' ||
       CASE WHEN contains(replace(replace(coalesce(CAST(gender AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '|') OR contains(replace(replace(coalesce(CAST(gender AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"') THEN '"' || replace(replace(replace(coalesce(CAST(gender AS VARCHAR), ''), chr(13), ' '), chr(10), ' '), '"', '""') || '"' ELSE replace(replace(coalesce(CAST(gender AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') END AS csv_line
    FROM ex
    UNION ALL
    SELECT 0, NULL, 'UPN|First Name|Middle Names|Surname|Address|NINO|DOB|Case Notes|Arrears|Credit|Number of Dependents|Gender'
)
SELECT CAST(row_number() OVER (ORDER BY ord, upn COLLATE "binary", csv_line COLLATE "binary") AS BIGINT) AS line_no, csv_line
FROM lines
