WITH days AS (
    SELECT sbrn, class_date, count(*) AS classes, coalesce(max(attended) = 1, false) AS present
    FROM attendance_daily GROUP BY sbrn, class_date
), runs AS (
    SELECT *, row_number() OVER student - row_number() OVER (PARTITION BY sbrn, present ORDER BY class_date) AS run,
           max(class_date) OVER (PARTITION BY sbrn) AS last_class
    FROM days WINDOW student AS (PARTITION BY sbrn ORDER BY class_date)
)
SELECT sbrn, min(class_date) AS first_day, max(class_date) AS last_day, count(*) AS days, sum(classes)::BIGINT AS classes,
       max(class_date) = max(last_class) AS ongoing
FROM runs WHERE NOT present GROUP BY sbrn, run HAVING count(*) >= 3
