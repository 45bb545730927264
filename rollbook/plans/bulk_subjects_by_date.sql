-- Teaching plan of every raw class year of the timetable for every day of 2024-08-01..2024-11-30.
WITH req AS (
  SELECT c.department, c.semester, g.d::DATE AS date
  FROM (SELECT DISTINCT department, semester FROM timetable_slots) c,
       generate_series(DATE '2024-08-01', DATE '2024-11-30', INTERVAL 1 DAY) g(d)
),
terms AS (
  SELECT lower(department) AS fd, lower(semester) AS fs,
         min({'d': department, 's': semester, 'a': start_date, 'b': end_date}) AS t
  FROM semester_dates GROUP BY 1, 2
),
working AS (
  SELECT r.* FROM req r
  LEFT JOIN terms t ON lower(r.department) = t.fd AND lower(r.semester) = t.fs
  WHERE isodow(r.date) <> 7
    AND NOT (isodow(r.date) = 6 AND day(r.date) BETWEEN 8 AND 14)
    AND r.date NOT IN (SELECT date FROM holidays WHERE date IS NOT NULL)
    AND (t.t.a IS NULL OR r.date >= t.t.a)
    AND (t.t.b IS NULL OR r.date <= t.t.b)
),
ss AS (
  SELECT s.*, c.subject_name AS s_name, c.type AS s_type
  FROM timetable_slots s
  LEFT JOIN (SELECT DISTINCT subject_id, semester, department, subject_name, type FROM subjects) c
    ON lower(trim(s.subject_id)) = lower(trim(c.subject_id))
   AND lower(trim(s.semester)) = lower(trim(c.semester))
   AND lower(trim(s.department)) = lower(trim(c.department))
)
SELECT w.department, w.semester, w.date, ss.subject_id,
       coalesce(ss.s_name, ss.subject_id) AS subject_name,
       coalesce(ss.s_type, ss.type) AS type,
       list_sort(list_distinct(list(ss.section))) AS sections,
       min(ss.period_no) AS first_period
FROM working w
JOIN ss ON lower(trim(ss.department)) = lower(trim(w.department))
       AND lower(trim(ss.semester)) = lower(trim(w.semester))
       AND lower(trim(ss.day)) = lower(strftime(w.date, '%a'))
GROUP BY w.department, w.semester, w.date, ss.subject_id, ss.s_name, ss.s_type, ss.type
