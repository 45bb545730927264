-- Department and semester summary of every student's latest attempt.
WITH latest AS (
  SELECT sbrn, semester, sgpa, percentage, result_status FROM (
    SELECT *, row_number() OVER (PARTITION BY sbrn, semester ORDER BY attempt DESC) AS rn FROM results_semester)
  WHERE rn = 1
)
SELECT s.department, l.semester, count(*) AS students, avg(l.sgpa) AS mean_sgpa, avg(l.percentage) AS mean_percentage,
       sum(CASE WHEN upper(trim(l.result_status)) IN ('PASS', 'PROMOTED') THEN 1 ELSE 0 END) AS passed
FROM latest l LEFT JOIN students s ON l.sbrn = s.sbrn GROUP BY 1, 2
