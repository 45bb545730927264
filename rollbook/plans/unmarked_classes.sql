-- Scheduled classes on working days of 2024-08-01..2024-09-30 with no attendance recorded.
WITH terms AS (
  SELECT lower(department) fd, lower(semester) fs,
         arg_min(start_date, (department, semester)) sd, arg_min(end_date, (department, semester)) ed
  FROM semester_dates GROUP BY 1, 2
),
cand AS (
  SELECT s.department, s.semester, s.section, s.subject_id, g.d::DATE AS class_date
  FROM timetable_slots s, generate_series(DATE '2024-08-01', DATE '2024-09-30', INTERVAL 1 DAY) g(d)
  WHERE s.subject_id IS NOT NULL AND lower(strftime(g.d, '%a')) = lower(trim(s.day))
),
working AS (
  SELECT c.* FROM cand c LEFT JOIN terms t ON lower(c.department) = t.fd AND lower(c.semester) = t.fs
  WHERE NOT (isodow(c.class_date) = 7 OR (isodow(c.class_date) = 6 AND day(c.class_date) BETWEEN 8 AND 14)
             OR c.class_date IN (SELECT date FROM holidays WHERE date IS NOT NULL)
             OR (t.sd IS NOT NULL AND c.class_date < t.sd) OR (t.ed IS NOT NULL AND c.class_date > t.ed))
)
SELECT DISTINCT lower(trim(department)) AS department, lower(trim(semester)) AS semester,
       lower(trim(section)) AS section, lower(trim(subject_id)) AS subject_id, class_date
FROM working w
WHERE NOT EXISTS (
  SELECT 1 FROM attendance_daily a
  WHERE a.class_date = w.class_date AND lower(trim(a.semester)) = lower(trim(w.semester))
    AND lower(trim(a.subject_id)) = lower(trim(w.subject_id))
    AND (lower(trim(a.section)) = lower(trim(w.section)) OR lower(trim(a.section)) = 'all'))
