-- Past prediction months whose outcome a late-recorded adverse event changes (label 1).
WITH dates AS (
    SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2021-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) t(d)
),
coh AS (
    SELECT p.person_id, dates.as_of FROM person p, dates
    WHERE p.dob IS NOT NULL
      AND year(dates.as_of) - year(p.dob) - CASE WHEN month(dates.as_of) < month(p.dob)
          OR (month(dates.as_of) = month(p.dob) AND day(dates.as_of) < day(p.dob)) THEN 1 ELSE 0 END >= 65
),
late AS (
    SELECT person_id, event_ts FROM (
        SELECT person_id, event_ts, recorded_at, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, code FROM history)
    WHERE recorded_at > TIMESTAMP '2023-12-25 00:00:00'
      AND (kind = 'fall' OR (kind = 'admission' AND code = 'EM') OR (kind = 'care_package' AND code IN ('NEW', 'INCREASE')))
)
SELECT DISTINCT coh.person_id, coh.as_of, 1 AS label
FROM coh JOIN late ON late.person_id = coh.person_id
 AND late.event_ts >= coh.as_of AND late.event_ts < coh.as_of + INTERVAL 12 MONTH
