-- Outcome of every delete request: the first request naming a stored roll number deletes it.
WITH r AS (
  SELECT DISTINCT upload_id, seq,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
              THEN payload::JSON ->> 'sbrn' END AS sbrn
  FROM sync_uploads WHERE route = 'delete_student'
),
first AS (SELECT sbrn, min((upload_id, seq)) AS f FROM r WHERE sbrn IS NOT NULL GROUP BY 1)
SELECT r.upload_id, r.seq, r.sbrn,
       CASE WHEN r.sbrn IN (SELECT sbrn FROM students) AND (r.upload_id, r.seq) = f.f THEN 'deleted'
            ELSE 'not_found' END AS status
FROM r LEFT JOIN first f ON f.sbrn = r.sbrn
