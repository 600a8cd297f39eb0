-- Dependents rows per person, 0 when none.
SELECT p.person_id, (SELECT count(*) FROM dependents d WHERE d.person_id = p.person_id)::BIGINT AS num_dependents
FROM person p
