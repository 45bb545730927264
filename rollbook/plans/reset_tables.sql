-- Row counts before and after emptying every stored table except the login table.
SELECT 'students' AS table_name, count(*) AS rows_before, 0 AS rows_after FROM students
UNION ALL SELECT 'faculty', count(*), 0 FROM faculty
UNION ALL SELECT 'subjects', count(*), 0 FROM subjects
UNION ALL SELECT 'timetable_slots', count(*), 0 FROM timetable_slots
UNION ALL SELECT 'semester_dates', count(*), 0 FROM semester_dates
UNION ALL SELECT 'holidays', count(*), 0 FROM holidays
UNION ALL SELECT 'attendance_daily', count(*), 0 FROM attendance_daily
UNION ALL SELECT 'results_semester', count(*), 0 FROM results_semester
UNION ALL SELECT 'result_subjects', count(*), 0 FROM result_subjects
