-- Missing gp records, care hours and address decile, by deprivation decile, on 2023-01-01.
WITH coh AS (
    SELECT person_id, CAST(2023 - year(dob) - CASE WHEN month(dob) > 1 OR (month(dob) = 1 AND day(dob) > 1) THEN 1 ELSE 0 END AS INTEGER) AS age
    FROM person WHERE dob IS NOT NULL
      AND 2023 - year(dob) - CASE WHEN month(dob) > 1 OR (month(dob) = 1 AND day(dob) > 1) THEN 1 ELSE 0 END >= 65
),
area AS (
    SELECT person_id, d AS deprivation_decile, r AS region_code FROM (
        SELECT a.person_id, ar.deprivation_decile AS d, ar.region_code AS r,
               row_number() OVER (PARTITION BY a.person_id ORDER BY ar.deprivation_decile, ar.region_code) AS rn
        FROM (SELECT person_id, upper(replace(postcode, ' ', '')) AS k FROM address) a
        JOIN areas ar ON ar.district = CASE WHEN length(a.k) > 3 THEN substr(a.k, 1, length(a.k) - 3) END)
    WHERE rn = 1
),
gp AS (SELECT DISTINCT person_id FROM history
       WHERE source = 'gp' AND event_ts < TIMESTAMP '2023-01-01' AND recorded_at < TIMESTAMP '2023-01-01'),
care AS (
    SELECT person_id FROM (
        SELECT person_id, value, row_number() OVER (PARTITION BY person_id ORDER BY event_ts DESC, event_id DESC) AS rn
        FROM history
        WHERE lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) = 'care_hours'
          AND event_ts < TIMESTAMP '2023-01-01' AND recorded_at < TIMESTAMP '2023-01-01')
    WHERE rn = 1 AND value IS NOT NULL
),
rows AS (
    SELECT area.deprivation_decile,
           coh.person_id NOT IN (SELECT person_id FROM gp) AS no_gp_record,
           coh.person_id NOT IN (SELECT person_id FROM care) AS no_care_hours,
           area.deprivation_decile IS NULL AS no_address
    FROM coh LEFT JOIN area USING (person_id)
),
long AS (
    SELECT deprivation_decile, 'no_gp_record' AS flag, no_gp_record AS m FROM rows
    UNION ALL SELECT deprivation_decile, 'no_care_hours', no_care_hours FROM rows
    UNION ALL SELECT deprivation_decile, 'no_address', no_address FROM rows
)
SELECT deprivation_decile, flag, count(*)::BIGINT AS n, count(*) FILTER (WHERE m)::BIGINT AS n_missing,
       (count(*) FILTER (WHERE m) / count(*))::DOUBLE AS rate
FROM long GROUP BY ALL
