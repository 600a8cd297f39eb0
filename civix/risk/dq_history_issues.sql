-- Rows per history quality issue; repeated_event counts rows beyond the first per event_id.
WITH h AS (
    SELECT *, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS k,
           person_id NOT IN (SELECT person_id FROM person) AS orphan
    FROM history
),
known(k) AS (VALUES ('condition'), ('medication'), ('consultation'), ('admission'), ('ae_visit'), ('fall'),
                    ('care_hours'), ('care_package'), ('assessment'))
SELECT 'orphan_person' AS issue, count(*) FILTER (WHERE orphan)::BIGINT AS n FROM h
UNION ALL SELECT 'unknown_kind', count(*) FILTER (WHERE k NOT IN (SELECT k FROM known))::BIGINT FROM h
UNION ALL SELECT 'nonstandard_kind', count(*) FILTER (WHERE k IN (SELECT k FROM known) AND kind NOT IN (SELECT k FROM known))::BIGINT FROM h
UNION ALL SELECT 'repeated_event', (count(*) - count(DISTINCT event_id))::BIGINT FROM h
UNION ALL SELECT 'late_recorded', count(*) FILTER (WHERE recorded_at > event_ts + INTERVAL 30 DAY)::BIGINT FROM h
UNION ALL SELECT 'negative_stay', count(*) FILTER (WHERE k = 'admission' AND value < 0)::BIGINT FROM h
UNION ALL SELECT 'excess_care_hours', count(*) FILTER (WHERE k = 'care_hours' AND value > 168)::BIGINT FROM h
UNION ALL SELECT 'null_code', count(*) FILTER (WHERE code IS NULL)::BIGINT FROM h
