-- Row count of each source table.
SELECT 'person' AS table_name, count(*)::BIGINT AS n FROM person
UNION ALL SELECT 'address', count(*)::BIGINT FROM address
UNION ALL SELECT 'arrears', count(*)::BIGINT FROM arrears
UNION ALL SELECT 'case_notes', count(*)::BIGINT FROM case_notes
UNION ALL SELECT 'dependents', count(*)::BIGINT FROM dependents
