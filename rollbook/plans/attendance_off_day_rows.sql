-- Stored attendance dated on a day off for the student's class year, with the first reason that applies.
WITH terms AS (
  SELECT lower(department) fd, lower(semester) fs,
         arg_min(start_date, (department, semester)) sd, arg_min(end_date, (department, semester)) ed
  FROM semester_dates GROUP BY 1, 2
),
r AS (
  SELECT a.sbrn, a.subject_id, a.semester, a.section, a.class_date,
         CASE WHEN isodow(a.class_date) = 7 THEN 'sunday'
              WHEN isodow(a.class_date) = 6 AND day(a.class_date) BETWEEN 8 AND 14 THEN 'second_saturday'
              WHEN a.class_date IN (SELECT date FROM holidays WHERE date IS NOT NULL) THEN 'holiday'
              WHEN (t.sd IS NOT NULL AND a.class_date < t.sd) OR (t.ed IS NOT NULL AND a.class_date > t.ed)
                THEN 'outside_term' END AS reason
  FROM attendance_daily a
  LEFT JOIN students s ON s.sbrn = a.sbrn
  LEFT JOIN terms t ON s.sbrn IS NOT NULL AND lower(s.department) = t.fd AND lower(a.semester) = t.fs
)
SELECT * FROM r WHERE reason IS NOT NULL
