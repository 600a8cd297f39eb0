-- Residents aged 65 or over on 2023-01-01, age in completed years.
WITH a AS (
    SELECT person_id, DATE '2023-01-01' AS as_of,
           CAST(2023 - year(dob) - CASE WHEN month(dob) > 1 OR (month(dob) = 1 AND day(dob) > 1) THEN 1 ELSE 0 END AS INTEGER) AS age
    FROM person WHERE dob IS NOT NULL
)
SELECT person_id, as_of, age FROM a WHERE age >= 65
