-- Row counts of the seven source profiling reports.
SELECT 'NULL_DOB' AS issue, count(*)::BIGINT AS n FROM person WHERE dob IS NULL
UNION ALL SELECT 'UNMAPPED_GENDER', count(*)::BIGINT FROM person
    WHERE gender IS NOT NULL AND lower(trim(gender, ' ')) NOT IN ('m', 'male', 'f', 'female', 'o', 'other', 'x', 'unknown')
UNION ALL SELECT 'SUSPECT_NINO', count(*)::BIGINT FROM person
    WHERE nino IS NOT NULL AND (upper(replace(nino, ' ', '')) = 'UNKNOWN'
          OR NOT regexp_full_match(upper(replace(nino, ' ', '')), '[A-Z]{2}[0-9]{6}[A-D]'))
UNION ALL SELECT 'MONEY_SCALE_RISK', count(*)::BIGINT FROM arrears
UNION ALL SELECT 'ADDRESS_QUALITY', count(*)::BIGINT FROM address
    WHERE line_1 IS NULL OR starts_with(upper(line_1), 'NO ADDRESS') OR postcode IS NULL
UNION ALL SELECT 'NULL_UPN', count(*)::BIGINT FROM person p LEFT JOIN address a ON a.person_id = p.person_id WHERE a.upn IS NULL
UNION ALL SELECT 'COVERAGE', count(*)::BIGINT FROM person p
    WHERE NOT EXISTS (SELECT 1 FROM address a WHERE a.person_id = p.person_id)
       OR NOT EXISTS (SELECT 1 FROM arrears r WHERE r.person_id = p.person_id)
       OR NOT EXISTS (SELECT 1 FROM case_notes n WHERE n.person_id = p.person_id)
