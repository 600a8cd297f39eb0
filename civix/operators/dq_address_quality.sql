-- Address rows with a missing line 1, an untrimmed no-address sentinel or a missing postcode.
SELECT 'ADDRESS_QUALITY' AS issue, person_id, line_1, postcode FROM address
WHERE line_1 IS NULL OR starts_with(upper(line_1), 'NO ADDRESS') OR postcode IS NULL
