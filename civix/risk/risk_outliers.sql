-- Implausible ages on 2024-07-01, negative stays, excess care hours and likely duplicate people.
WITH ages AS (
    SELECT person_id, 2024 - year(dob) - CASE WHEN month(dob) > 7 OR (month(dob) = 7 AND day(dob) > 1) THEN 1 ELSE 0 END AS age
    FROM person WHERE dob IS NOT NULL
),
h AS (SELECT DISTINCT event_id, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, value FROM history),
ident AS (
    SELECT DISTINCT p.person_id, upper(trim(p.first_name, ' ')) AS fn, upper(trim(p.surname, ' ')) AS sn,
           CAST(p.dob AS DATE) AS d, upper(replace(a.postcode, ' ', '')) AS pc
    FROM person p JOIN address a ON a.person_id = p.person_id
    WHERE p.first_name IS NOT NULL AND p.surname IS NOT NULL AND p.dob IS NOT NULL AND a.postcode IS NOT NULL
),
shared AS (SELECT fn, sn, d, pc FROM ident GROUP BY ALL HAVING count(DISTINCT person_id) > 1)
SELECT 'person' AS table_name, person_id AS key_value, 'implausible_age' AS issue FROM ages WHERE age < 0 OR age > 110
UNION ALL SELECT DISTINCT 'history', event_id, 'negative_stay' FROM h WHERE kind = 'admission' AND value < 0
UNION ALL SELECT DISTINCT 'history', event_id, 'excess_care_hours' FROM h WHERE kind = 'care_hours' AND value > 168
UNION ALL SELECT DISTINCT 'person', i.person_id, 'duplicate_person' FROM ident i JOIN shared USING (fn, sn, d, pc)
