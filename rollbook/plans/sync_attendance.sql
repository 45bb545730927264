-- Daily attendance after every attendance change upload, by replaying the last-write-wins rule:
-- per key, the earliest row is the base; a NULL base time is never replaced; otherwise the earliest
-- row carrying the largest time wins, and the subject always comes from the base.
WITH bad AS (
  SELECT DISTINCT upload_id FROM attendance_changes
  WHERE sbrn IS NULL OR subject_id IS NULL OR subject IS NULL OR semester IS NULL OR section IS NULL
     OR class_date IS NULL OR attended IS NULL
),
rows AS (
  SELECT sbrn, subject_id, subject, semester, section, class_date, attended, last_updated, 0 AS t, 0 AS u, 0 AS s
  FROM attendance_daily
  UNION
  SELECT sbrn, subject_id, subject, semester, section, class_date, attended, last_updated, 1, upload_id, seq
  FROM attendance_changes WHERE upload_id NOT IN (SELECT upload_id FROM bad)
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY sbrn, subject_id, semester, section, class_date ORDER BY t, u, s) AS pos,
    max(last_updated) OVER (PARTITION BY sbrn, subject_id, semester, section, class_date) AS top
  FROM rows
),
base AS (SELECT * FROM ranked WHERE pos = 1),
win AS (
  SELECT sbrn, subject_id, semester, section, class_date, arg_min(attended, (t, u, s)) AS attended,
         min(last_updated) AS last_updated
  FROM ranked WHERE last_updated = top GROUP BY 1, 2, 3, 4, 5
)
SELECT b.sbrn, b.subject_id, b.subject, b.semester, b.section, b.class_date,
       CASE WHEN b.last_updated IS NULL THEN b.attended ELSE w.attended END AS attended,
       CASE WHEN b.last_updated IS NULL THEN NULL ELSE w.last_updated END AS last_updated
FROM base b LEFT JOIN win w USING (sbrn, subject_id, semester, section, class_date)
