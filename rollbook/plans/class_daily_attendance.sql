-- Present, absent and total rows per class, subject and date.
SELECT semester, section, subject_id, class_date,
       sum(CASE WHEN attended = 1 THEN 1 ELSE 0 END) AS present,
       sum(CASE WHEN attended = 0 THEN 1 ELSE 0 END) AS absent, count(*) AS total
FROM attendance_daily GROUP BY 1, 2, 3, 4
