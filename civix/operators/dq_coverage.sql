-- Per person, which of address, arrears and case notes holds no row for them.
SELECT p.person_id,
       CASE WHEN EXISTS (SELECT 1 FROM address a WHERE a.person_id = p.person_id) THEN '' ELSE 'no_address' END AS addr,
       CASE WHEN EXISTS (SELECT 1 FROM arrears r WHERE r.person_id = p.person_id) THEN '' ELSE 'no_arrears' END AS arrears,
       CASE WHEN EXISTS (SELECT 1 FROM case_notes n WHERE n.person_id = p.person_id) THEN '' ELSE 'no_casenotes' END AS casenotes
FROM person p
