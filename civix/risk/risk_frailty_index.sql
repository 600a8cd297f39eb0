-- Share of frailty-deficit codes on record before 2023-01-01, per cohort person.
WITH coh AS (
    SELECT person_id FROM person
    WHERE dob IS NOT NULL
      AND 2023 - year(dob) - CASE WHEN month(dob) > 1 OR (month(dob) = 1 AND day(dob) > 1) THEN 1 ELSE 0 END >= 65
),
def AS (SELECT DISTINCT code FROM value_sets WHERE set_name = 'frailty_deficit'),
n AS (
    SELECT person_id, count(DISTINCT code) AS k FROM history
    WHERE lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) = 'condition'
      AND event_ts < TIMESTAMP '2023-01-01' AND recorded_at < TIMESTAMP '2023-01-01'
      AND code IN (SELECT code FROM def)
    GROUP BY person_id
)
SELECT c.person_id, coalesce(n.k, 0)::BIGINT AS n_deficits,
       coalesce(n.k, 0) / (SELECT count(*) FROM def)::DOUBLE AS frailty_index
FROM coh c LEFT JOIN n ON n.person_id = c.person_id
