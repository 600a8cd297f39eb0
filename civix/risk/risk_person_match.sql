-- Registration records linked by a valid NINO held by one person, else by surname, DOB and postcode.
WITH pn AS (
    SELECT upper(replace(nino, ' ', '')) AS nino, min(person_id) AS person_id FROM person
    WHERE regexp_full_match(upper(replace(nino, ' ', '')), '[A-Z]{2}[0-9]{6}[A-D]')
    GROUP BY 1 HAVING count(DISTINCT person_id) = 1
),
pd AS (
    SELECT sn, d, pc, min(person_id) AS person_id FROM (
        SELECT DISTINCT p.person_id, upper(trim(p.surname, ' ')) AS sn, CAST(p.dob AS DATE) AS d,
               upper(replace(a.postcode, ' ', '')) AS pc
        FROM person p JOIN address a ON a.person_id = p.person_id
        WHERE p.surname IS NOT NULL AND p.dob IS NOT NULL AND a.postcode IS NOT NULL)
    GROUP BY ALL HAVING count(DISTINCT person_id) = 1
),
r AS (
    SELECT record_id,
           CASE WHEN regexp_full_match(upper(replace(nino, ' ', '')), '[A-Z]{2}[0-9]{6}[A-D]') THEN upper(replace(nino, ' ', '')) END AS nino,
           upper(trim(surname, ' ')) AS sn, CAST(dob AS DATE) AS d, upper(replace(postcode, ' ', '')) AS pc
    FROM registrations
)
SELECT r.record_id, coalesce(pn.person_id, pd.person_id) AS person_id,
       CASE WHEN pn.person_id IS NOT NULL THEN 'nino' WHEN pd.person_id IS NOT NULL THEN 'demographic' END AS rule
FROM r LEFT JOIN pn ON pn.nino = r.nino LEFT JOIN pd ON pd.sn = r.sn AND pd.d = r.d AND pd.pc = r.pc
