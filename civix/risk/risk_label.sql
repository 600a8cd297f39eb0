-- Adverse event (fall, emergency admission, care escalation) in 2023, per cohort person on 2023-01-01.
WITH coh AS (
    SELECT person_id FROM person
    WHERE dob IS NOT NULL
      AND 2023 - year(dob) - CASE WHEN month(dob) > 1 OR (month(dob) = 1 AND day(dob) > 1) THEN 1 ELSE 0 END >= 65
),
ev AS (
    SELECT DISTINCT person_id FROM (
        SELECT person_id, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, code FROM history
        WHERE event_ts >= TIMESTAMP '2023-01-01' AND event_ts < TIMESTAMP '2024-01-01')
    WHERE kind = 'fall' OR (kind = 'admission' AND code = 'EM') OR (kind = 'care_package' AND code IN ('NEW', 'INCREASE'))
)
SELECT c.person_id, DATE '2023-01-01' AS as_of, CASE WHEN c.person_id IN (SELECT person_id FROM ev) THEN 1 ELSE 0 END AS label
FROM coh c
