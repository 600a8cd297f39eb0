-- NINOs that are the UNKNOWN sentinel or do not fit two letters, six digits and A-D.
SELECT 'SUSPECT_NINO' AS issue, person_id, nino FROM person
WHERE nino IS NOT NULL
  AND (upper(replace(nino, ' ', '')) = 'UNKNOWN'
       OR NOT regexp_full_match(upper(replace(nino, ' ', '')), '[A-Z]{2}[0-9]{6}[A-D]'))
