-- Stored attendance for a subject the class timetable does not schedule on that weekday.
SELECT a.sbrn, a.subject_id, a.semester, a.section, a.class_date, s.department
FROM attendance_daily a JOIN students s ON s.sbrn = a.sbrn
WHERE NOT EXISTS (
  SELECT 1 FROM timetable_slots t
  WHERE lower(trim(t.department)) = lower(trim(s.department)) AND lower(trim(t.semester)) = lower(trim(a.semester))
    AND lower(trim(t.subject_id)) = lower(trim(a.subject_id))
    AND lower(trim(t.day)) = lower(strftime(a.class_date, '%a'))
    AND (lower(a.section) = 'all' OR lower(trim(t.section)) = lower(trim(a.section))))
