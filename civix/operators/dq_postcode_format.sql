-- Missing, unspaced or malformed postcodes.
WITH t AS (SELECT person_id, postcode, upper(trim(postcode, ' ')) AS p FROM address)
SELECT person_id, postcode,
       CASE WHEN postcode IS NULL OR p = '' THEN 'MISSING'
            WHEN regexp_full_match(p, '[A-Z]{1,2}[0-9][A-Z0-9]?[0-9][A-Z]{2}') THEN 'UNSPACED'
            ELSE 'BAD_FORMAT' END AS issue
FROM t
WHERE postcode IS NULL OR p = '' OR NOT regexp_full_match(p, '[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}')
