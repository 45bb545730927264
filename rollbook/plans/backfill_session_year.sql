-- Blank session years with the year derived from the roll number.
SELECT sbrn, session_year AS old_session_year,
       CASE WHEN length(sbrn) = 1 THEN session_year
            WHEN regexp_matches(sbrn, '^[0-9]{2}') THEN (2000 + substr(sbrn, 1, 2)::INTEGER)::VARCHAR
       END AS new_session_year
FROM students WHERE session_year IS NULL OR trim(session_year, ' ' || chr(9) || chr(10) || chr(13)) = ''
