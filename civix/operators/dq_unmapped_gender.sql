-- Non-null gender values that, space-trimmed and lower-cased, map to no known value.
SELECT 'UNMAPPED_GENDER' AS issue, person_id, gender FROM person
WHERE gender IS NOT NULL
  AND lower(trim(gender, ' ')) NOT IN ('m', 'male', 'f', 'female', 'o', 'other', 'x', 'unknown')
