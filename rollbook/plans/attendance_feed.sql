-- Every daily attendance row (no cursor).
SELECT sbrn, subject_id, subject, semester, section, class_date, attended, last_updated FROM attendance_daily
