-- Address rows whose UPN is the person_id of another person.
SELECT a.person_id, a.upn FROM address a
WHERE a.upn IS NOT NULL AND a.upn <> a.person_id
  AND EXISTS (SELECT 1 FROM person p WHERE p.person_id = a.upn)
