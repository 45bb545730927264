-- Default department's attendance rows for semester s1, subject cs101, September 2024.
SELECT a.sbrn, a.subject, a.semester, a.section, a.class_date, a.attended
FROM attendance_daily a JOIN students s ON a.sbrn = s.sbrn
WHERE lower(s.department) = 'cse-c0000' AND lower(a.semester) = 's1' AND lower(a.subject) = 'cs101'
  AND a.class_date >= DATE '2024-09-01' AND a.class_date < DATE '2024-10-01'
