-- Hazard flags of every non-null case note.
SELECT person_id,
       contains(case_notes, chr(13)) OR contains(case_notes, chr(10)) AS has_newline,
       contains(case_notes, chr(9)) AS has_tab,
       contains(case_notes, '|') AS has_delimiter,
       contains(case_notes, '"') AS has_quote,
       regexp_matches(case_notes, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS has_email,
       regexp_matches(case_notes, '[0-9](?: ?[0-9]){9,}') AS has_phone,
       length(case_notes) > 7000 AS over_length
FROM case_notes WHERE case_notes IS NOT NULL
