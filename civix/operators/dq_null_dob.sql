-- People whose date of birth is missing.
SELECT 'NULL_DOB' AS issue, person_id, first_name, surname, dob FROM person WHERE dob IS NULL
