-- Classes, attended and rate per exact (sbrn, subject_id, semester).
SELECT sbrn, subject_id, semester, count(*) AS classes, sum(CASE WHEN attended = 1 THEN 1 ELSE 0 END) AS attended,
       sum(CASE WHEN attended = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS rate
FROM attendance_daily GROUP BY 1, 2, 3
