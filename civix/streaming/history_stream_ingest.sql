-- Clean event table: one row per distinct valid event_id, kind trimmed and lower-cased.
SELECT DISTINCT event_id, person_id, event_ts, recorded_at,
       lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, code, value, source
FROM history
WHERE person_id IN (SELECT person_id FROM person)
  AND lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) IN
      ('condition', 'medication', 'consultation', 'admission', 'ae_visit', 'fall', 'care_hours', 'care_package', 'assessment')
  AND recorded_at >= event_ts
