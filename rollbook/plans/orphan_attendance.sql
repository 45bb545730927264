-- Roll numbers in stored or arriving attendance with no student, and their row counts.
WITH ids AS (SELECT sbrn FROM attendance_daily WHERE sbrn IS NOT NULL
             UNION SELECT sbrn FROM attendance_changes WHERE sbrn IS NOT NULL)
SELECT i.sbrn,
       (SELECT count(*) FROM attendance_daily a WHERE a.sbrn = i.sbrn) AS stored_rows,
       (SELECT count(*) FROM attendance_changes c WHERE c.sbrn = i.sbrn) AS change_rows
FROM ids i WHERE i.sbrn NOT IN (SELECT sbrn FROM students WHERE sbrn IS NOT NULL)
