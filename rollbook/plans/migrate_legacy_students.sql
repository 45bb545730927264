-- Legacy desktop students inserted when their roll number is new; the first record wins.
WITH r AS (
  SELECT DISTINCT upload_id, seq, payload::JSON ->> 'sbrn' AS sbrn, payload::JSON ->> 'name' AS name,
         payload::JSON ->> 'department' AS department, payload::JSON ->> 'semester' AS semester,
         payload::JSON ->> 'section' AS section
  FROM sync_uploads
  WHERE route = 'legacy' AND table_name = 'legacy_students' AND json_valid(payload)
    AND json_type(payload::JSON) = 'OBJECT'
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sbrn ORDER BY upload_id, seq) AS rn FROM r
                 WHERE sbrn IS NOT NULL) WHERE rn = 1
)
SELECT sbrn, name, department, semester, section FROM firsts
WHERE sbrn NOT IN (SELECT sbrn FROM students WHERE sbrn IS NOT NULL)
