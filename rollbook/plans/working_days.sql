-- Working calendar of every raw class year of the timetable over the term.
WITH classes AS (SELECT DISTINCT department, semester FROM timetable_slots),
days AS (SELECT c.department, c.semester, g.d::DATE AS date
         FROM classes c, generate_series(DATE '2024-08-01', DATE '2024-11-30', INTERVAL 1 DAY) g(d)),
terms AS (SELECT lower(department) fd, lower(semester) fs,
                 arg_min(start_date, (department, semester)) sd, arg_min(end_date, (department, semester)) ed
          FROM semester_dates GROUP BY 1, 2)
SELECT d.department, d.semester, d.date,
       NOT (isodow(d.date) = 7 OR (isodow(d.date) = 6 AND day(d.date) BETWEEN 8 AND 14)
            OR d.date IN (SELECT date FROM holidays WHERE date IS NOT NULL)
            OR (t.sd IS NOT NULL AND d.date < t.sd) OR (t.ed IS NOT NULL AND d.date > t.ed)) AS working
FROM days d LEFT JOIN terms t ON lower(d.department) = t.fd AND lower(d.semester) = t.fs
