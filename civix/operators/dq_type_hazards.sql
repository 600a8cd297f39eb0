-- Dates of birth with a time of day and non-ASCII text values, where any.
WITH c AS (
    SELECT 'person' AS table_name, 'dob' AS column_name, 'DOB_HAS_TIME' AS issue,
           count(*) FILTER (WHERE dob IS NOT NULL AND CAST(dob AS DATE) <> dob) AS n FROM person
    UNION ALL SELECT 'person', 'first_name', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(first_name, '[^\x00-\x7F]')) FROM person
    UNION ALL SELECT 'person', 'second_name', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(second_name, '[^\x00-\x7F]')) FROM person
    UNION ALL SELECT 'person', 'third_name', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(third_name, '[^\x00-\x7F]')) FROM person
    UNION ALL SELECT 'person', 'surname', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(surname, '[^\x00-\x7F]')) FROM person
    UNION ALL SELECT 'person', 'nino', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(nino, '[^\x00-\x7F]')) FROM person
    UNION ALL SELECT 'person', 'gender', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(gender, '[^\x00-\x7F]')) FROM person
    UNION ALL SELECT 'address', 'line_1', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(line_1, '[^\x00-\x7F]')) FROM address
    UNION ALL SELECT 'address', 'line_2', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(line_2, '[^\x00-\x7F]')) FROM address
    UNION ALL SELECT 'address', 'line_3', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(line_3, '[^\x00-\x7F]')) FROM address
    UNION ALL SELECT 'address', 'line_4', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(line_4, '[^\x00-\x7F]')) FROM address
    UNION ALL SELECT 'address', 'postcode', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(postcode, '[^\x00-\x7F]')) FROM address
    UNION ALL SELECT 'case_notes', 'case_notes', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(case_notes, '[^\x00-\x7F]')) FROM case_notes
    UNION ALL SELECT 'dependents', 'name', 'NON_ASCII', count(*) FILTER (WHERE regexp_matches(name, '[^\x00-\x7F]')) FROM dependents
)
SELECT table_name, column_name, issue, n::BIGINT AS n FROM c WHERE n > 0
