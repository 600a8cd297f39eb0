-- UPNs on two or more extract rows (a repeated child key repeats a person's row).
SELECT CAST(a.upn AS VARCHAR) AS upn, count(*)::BIGINT AS n
FROM person p
JOIN address a ON a.person_id = p.person_id
LEFT JOIN arrears r ON r.person_id = p.person_id
LEFT JOIN case_notes n ON n.person_id = p.person_id
WHERE p.dob IS NOT NULL AND a.upn IS NOT NULL
GROUP BY a.upn HAVING count(*) >= 2
