-- Concept flags per person from case notes, case-insensitive, white space runs as one space.
WITH n AS (
    SELECT person_id, lower(regexp_replace(case_notes, '[ \t\r\n]+', ' ', 'g')) AS note
    FROM case_notes WHERE case_notes IS NOT NULL
),
t AS (
    SELECT replace(set_name, 'note_', '') AS concept, lower(regexp_replace(term, '[ \t\r\n]+', ' ', 'g')) AS term
    FROM value_sets WHERE set_name IN ('note_falls', 'note_confusion', 'note_not_coping', 'note_carer_strain')
      AND term IS NOT NULL
)
SELECT person_id,
       bool_or(EXISTS (SELECT 1 FROM t WHERE concept = 'falls' AND contains(note, term))) AS falls,
       bool_or(EXISTS (SELECT 1 FROM t WHERE concept = 'confusion' AND contains(note, term))) AS confusion,
       bool_or(EXISTS (SELECT 1 FROM t WHERE concept = 'not_coping' AND contains(note, term))) AS not_coping,
       bool_or(EXISTS (SELECT 1 FROM t WHERE concept = 'carer_strain' AND contains(note, term))) AS carer_strain
FROM n GROUP BY person_id
