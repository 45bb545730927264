WITH overall AS (
    SELECT *, row_number() OVER (PARTITION BY sbrn, semester ORDER BY attempt DESC, id DESC) AS place FROM results_semester
), latest AS (
    SELECT *, coalesce(upper(trim(status)) = 'PASS', false) AS is_passed,
           row_number() OVER (PARTITION BY sbrn, semester, subject_id ORDER BY attempt DESC, id DESC) AS place
    FROM result_subjects
), taken AS (
    SELECT sbrn, semester, count(*) AS subjects, count(*) FILTER (is_passed) AS passed, sum(marks_obtained) AS marks,
           coalesce(list(subject_id ORDER BY subject_id) FILTER (NOT is_passed), []) AS outstanding
    FROM latest WHERE place = 1 GROUP BY sbrn, semester
)
SELECT sbrn, semester, students.name, attempt, percentage, sgpa, result_status, coalesce(subjects, 0) AS subjects,
       coalesce(passed, 0) AS passed, marks, coalesce(outstanding, []) AS outstanding
FROM (SELECT sbrn, semester, attempt, percentage, sgpa, result_status FROM overall WHERE place = 1) FULL JOIN taken USING (sbrn, semester) LEFT JOIN (SELECT sbrn, name FROM students) AS students USING (sbrn)
