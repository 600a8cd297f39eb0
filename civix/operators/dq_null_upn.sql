-- People with no address row or an address row whose UPN is null.
SELECT 'NULL_UPN' AS issue, p.person_id, p.first_name, p.surname
FROM person p LEFT JOIN address a ON a.person_id = p.person_id
WHERE a.upn IS NULL
