-- Feature table for every month 2021-01 to 2023-12 by brute force: eligible events joined to each date.
WITH dates AS (
    SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2021-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) t(d)
),
coh AS (
    SELECT p.person_id, dates.as_of,
           CAST(year(dates.as_of) - year(p.dob) - CASE WHEN month(dates.as_of) < month(p.dob)
                OR (month(dates.as_of) = month(p.dob) AND day(dates.as_of) < day(p.dob)) THEN 1 ELSE 0 END AS INTEGER) AS age
    FROM person p, dates WHERE p.dob IS NOT NULL
),
c AS (SELECT * FROM coh WHERE age >= 65),
ev AS (
    SELECT DISTINCT event_id, person_id, event_ts, recorded_at,
           lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, code, value FROM history
),
el AS (
    SELECT c.person_id, c.as_of, ev.event_id, ev.event_ts, ev.kind, ev.code, ev.value
    FROM c JOIN ev ON ev.person_id = c.person_id AND ev.event_ts < c.as_of AND ev.recorded_at < c.as_of
),
cond AS (
    SELECT person_id, as_of, count(DISTINCT code) AS n_conditions,
           count(DISTINCT code) FILTER (WHERE code IN (SELECT code FROM value_sets WHERE set_name = 'long_term_condition')) AS n_ltc,
           count(DISTINCT code) FILTER (WHERE code IN (SELECT code FROM value_sets WHERE set_name = 'frailty_deficit')) AS n_def
    FROM el WHERE kind = 'condition' AND code IS NOT NULL GROUP BY ALL
),
med AS (
    SELECT m.person_id, m.as_of, count(*) AS n_med, sum(coalesce(a.weight, 0)) AS acb
    FROM (SELECT DISTINCT person_id, as_of, code FROM el
          WHERE kind = 'medication' AND code IS NOT NULL AND event_ts >= as_of - INTERVAL 12 MONTH) m
    LEFT JOIN (SELECT code, weight FROM value_sets WHERE set_name = 'anticholinergic') a ON a.code = m.code
    GROUP BY ALL
),
cnt AS (
    SELECT person_id, as_of,
           count(*) FILTER (WHERE kind = 'admission' AND event_ts >= as_of - INTERVAL 12 MONTH) AS adm12,
           count(*) FILTER (WHERE kind = 'ae_visit' AND event_ts >= as_of - INTERVAL 12 MONTH) AS ae12,
           count(*) FILTER (WHERE kind = 'fall' AND event_ts >= as_of - INTERVAL 12 MONTH) AS fall12,
           count(*) FILTER (WHERE kind = 'care_package' AND code IN ('NEW', 'INCREASE')
                            AND event_ts >= as_of - INTERVAL 6 MONTH) AS esc
    FROM el GROUP BY ALL
),
care AS (
    SELECT person_id, as_of, value FROM (
        SELECT person_id, as_of, value,
               row_number() OVER (PARTITION BY person_id, as_of ORDER BY event_ts DESC, event_id DESC) AS rn
        FROM el WHERE kind = 'care_hours') WHERE rn = 1
),
months AS (SELECT range AS i FROM range(1, 13)),
grid AS (SELECT c.person_id, c.as_of, m.i FROM c, months m),
cons AS (
    SELECT person_id, as_of,
           13 - ((year(as_of) * 12 + month(as_of)) - (year(event_ts) * 12 + month(event_ts))) AS i, count(*) AS n
    FROM el WHERE kind = 'consultation' AND event_ts >= as_of - INTERVAL 12 MONTH GROUP BY ALL
),
trend AS (
    SELECT g.person_id, g.as_of, avg(coalesce(cons.n, 0)) AS rate, regr_slope(coalesce(cons.n, 0), g.i) AS slope
    FROM grid g LEFT JOIN cons USING (person_id, as_of, i) GROUP BY ALL
),
lab AS (
    SELECT DISTINCT c.person_id, c.as_of FROM c JOIN ev ON ev.person_id = c.person_id
     AND ev.event_ts >= c.as_of AND ev.event_ts < c.as_of + INTERVAL 12 MONTH
    WHERE ev.kind = 'fall' OR (ev.kind = 'admission' AND ev.code = 'EM')
       OR (ev.kind = 'care_package' AND ev.code IN ('NEW', 'INCREASE'))
),
dep AS (
    SELECT a.person_id, min(ar.deprivation_decile) AS d
    FROM (SELECT person_id, upper(replace(postcode, ' ', '')) AS k FROM address) a
    JOIN areas ar ON ar.district = CASE WHEN length(a.k) > 3 THEN substr(a.k, 1, length(a.k) - 3) END
    GROUP BY a.person_id
),
ndef AS (SELECT count(DISTINCT code) AS n FROM value_sets WHERE set_name = 'frailty_deficit')
SELECT c.person_id, c.as_of, c.age,
       coalesce(cond.n_conditions, 0)::BIGINT AS n_conditions, coalesce(cond.n_ltc, 0)::BIGINT AS n_ltc,
       coalesce(med.n_med, 0)::BIGINT AS n_medications_12m, coalesce(med.acb, 0)::DOUBLE AS acb_score,
       coalesce(cnt.adm12, 0)::BIGINT AS admissions_12m, coalesce(cnt.ae12, 0)::BIGINT AS ae_visits_12m,
       coalesce(cnt.fall12, 0)::BIGINT AS falls_12m, care.value AS care_hours_latest, dep.d AS deprivation_decile,
       CASE WHEN (SELECT n FROM ndef) > 0 THEN coalesce(cond.n_def, 0) / (SELECT n FROM ndef)::DOUBLE ELSE 0.0 END AS frailty_index,
       trend.rate::DOUBLE AS consult_rate, trend.slope::DOUBLE AS consult_slope,
       coalesce(cnt.esc, 0) > 0 AS escalated,
       CASE WHEN c.as_of + INTERVAL 12 MONTH > DATE '2025-01-01' THEN NULL
            WHEN lab.person_id IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS label
FROM c
LEFT JOIN cond USING (person_id, as_of)
LEFT JOIN med USING (person_id, as_of)
LEFT JOIN cnt USING (person_id, as_of)
LEFT JOIN care USING (person_id, as_of)
LEFT JOIN trend USING (person_id, as_of)
LEFT JOIN lab USING (person_id, as_of)
LEFT JOIN dep ON dep.person_id = c.person_id
