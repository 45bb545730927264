-- Distinct semesters of the default department's students, NULL kept.
SELECT DISTINCT semester FROM students WHERE lower(department) = lower('cse-c0000')
