-- Residents of 65 or over and their emergency care, per month and locality.
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', event_ts) AS DATE) AS month FROM history WHERE event_ts IS NOT NULL
), places AS (
    SELECT a.person_id, arg_min(r.locality, r.district) AS locality
    FROM address a
    JOIN areas r ON r.district = left(upper(replace(a.postcode, ' ', '')), greatest(length(replace(a.postcode, ' ', '')) - 3, 0))
    GROUP BY a.person_id
), residents AS (
    SELECT m.month, p.person_id, l.locality
    FROM person p CROSS JOIN months m LEFT JOIN places l ON l.person_id = p.person_id
    WHERE date_part('year', m.month) - date_part('year', p.dob)
        - CASE WHEN strftime(m.month, '%m%d') < strftime(p.dob, '%m%d') THEN 1 ELSE 0 END >= 65
), events AS (
    SELECT DISTINCT event_id, person_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, lower(trim(kind)) AS kind, code, value
    FROM history
), per_person AS (
    SELECT person_id, month,
        count(*) FILTER (kind = 'admission' AND code = 'EM') AS emergency_admissions,
        sum(greatest(coalesce(value, 0), 0)) FILTER (kind = 'admission' AND code = 'EM') AS bed_days,
        count(*) FILTER (kind = 'ae_visit') AS ae_visits,
        count(*) FILTER (kind = 'fall') AS falls
    FROM events GROUP BY person_id, month
)
SELECT r.month, r.locality, count(*) AS residents,
    CAST(coalesce(sum(e.emergency_admissions), 0) AS BIGINT) AS emergency_admissions,
    CAST(coalesce(sum(e.bed_days), 0) AS DOUBLE) AS bed_days,
    CAST(coalesce(sum(e.ae_visits), 0) AS BIGINT) AS ae_visits,
    CAST(coalesce(sum(e.falls), 0) AS BIGINT) AS falls,
    1000 * coalesce(sum(e.emergency_admissions), 0) / count(*) AS admissions_per_1000
FROM residents r LEFT JOIN per_person e ON e.person_id = r.person_id AND e.month = r.month
GROUP BY r.month, r.locality
