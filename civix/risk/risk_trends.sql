-- Monthly consultation counts of 2022, their mean and least-squares slope, and recent escalation.
WITH coh AS (
    SELECT person_id FROM person
    WHERE dob IS NOT NULL
      AND 2023 - year(dob) - CASE WHEN month(dob) > 1 OR (month(dob) = 1 AND day(dob) > 1) THEN 1 ELSE 0 END >= 65
),
ev AS (
    SELECT DISTINCT event_id, person_id, event_ts, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, code
    FROM history WHERE event_ts < TIMESTAMP '2023-01-01' AND recorded_at < TIMESTAMP '2023-01-01'
),
months AS (SELECT range AS i FROM range(1, 13)),
grid AS (SELECT c.person_id, m.i FROM coh c CROSS JOIN months m),
cnt AS (
    SELECT person_id, month(event_ts) AS i, count(*) AS n FROM ev
    WHERE kind = 'consultation' AND event_ts >= TIMESTAMP '2022-01-01' GROUP BY ALL
),
series AS (SELECT g.person_id, g.i, coalesce(cnt.n, 0) AS n FROM grid g LEFT JOIN cnt USING (person_id, i)),
esc AS (
    SELECT DISTINCT person_id FROM ev
    WHERE kind = 'care_package' AND code IN ('NEW', 'INCREASE') AND event_ts >= TIMESTAMP '2022-07-01'
)
SELECT s.person_id, avg(n)::DOUBLE AS consult_rate, regr_slope(n, i)::DOUBLE AS consult_slope,
       s.person_id IN (SELECT person_id FROM esc) AS escalated
FROM series s GROUP BY s.person_id
