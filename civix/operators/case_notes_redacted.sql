-- Case notes with e-mail addresses, then phone numbers, masked and counted.
WITH e AS (
    SELECT person_id, case_notes,
        regexp_replace(case_notes, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[email]', 'g') AS masked
    FROM case_notes
)
SELECT person_id,
    regexp_replace(masked, '[0-9](?: ?[0-9]){9,}', '[phone]', 'g') AS case_notes,
    CAST(coalesce(len(regexp_extract_all(case_notes, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))
        + len(regexp_extract_all(masked, '[0-9](?: ?[0-9]){9,}')), 0) AS BIGINT) AS n_masked
FROM e
