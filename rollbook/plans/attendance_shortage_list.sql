-- Active roster students with a subject attendance rate below 0.75.
WITH g AS (
  SELECT sbrn, subject_id, semester, count(*) AS classes, sum(CASE WHEN attended = 1 THEN 1 ELSE 0 END) AS attended
  FROM attendance_daily GROUP BY 1, 2, 3
)
SELECT g.sbrn, g.subject_id, g.semester, s.name, s.department, g.classes, g.attended,
       g.attended::DOUBLE / g.classes AS rate
FROM g JOIN students s ON s.sbrn = g.sbrn
WHERE g.attended::DOUBLE / g.classes < 0.75
  AND coalesce(s.status_locked, 0) = 0 AND upper(coalesce(s.academic_status, 'ACTIVE')) = 'ACTIVE'
