-- Class balance of the 2023 outcome overall and by age band, deprivation decile and region.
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
lab AS (
    SELECT DISTINCT person_id FROM (
        SELECT person_id, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, code FROM history
        WHERE event_ts >= TIMESTAMP '2023-01-01' AND event_ts < TIMESTAMP '2024-01-01')
    WHERE kind = 'fall' OR (kind = 'admission' AND code = 'EM') OR (kind = 'care_package' AND code IN ('NEW', 'INCREASE'))
),
r AS (
    SELECT coh.age, area.deprivation_decile, area.region_code,
           CASE WHEN coh.person_id IN (SELECT person_id FROM lab) THEN 1 ELSE 0 END AS label
    FROM coh LEFT JOIN area USING (person_id)
),
g AS (
    SELECT 'all' AS dim, 'all' AS value, label FROM r
    UNION ALL SELECT 'age_band', CASE WHEN age >= 90 THEN '90+' ELSE CAST(age // 5 * 5 AS VARCHAR) || '-' || CAST(age // 5 * 5 + 4 AS VARCHAR) END, label FROM r
    UNION ALL SELECT 'deprivation_decile', coalesce(CAST(deprivation_decile AS VARCHAR), 'unknown'), label FROM r
    UNION ALL SELECT 'region', coalesce(CAST(region_code AS VARCHAR), 'unknown'), label FROM r
)
SELECT dim, value, count(*)::BIGINT AS n, sum(label)::BIGINT AS positives, (sum(label) / count(*))::DOUBLE AS rate
FROM g GROUP BY ALL
