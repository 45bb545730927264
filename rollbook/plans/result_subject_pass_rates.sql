-- Results, passes, mean marks and mean share per exact (semester, subject_id).
SELECT semester, subject_id, count(*) AS results,
       sum(CASE WHEN upper(trim(status)) = 'PASS' THEN 1 ELSE 0 END) AS passed,
       avg(marks_obtained) AS mean_marks,
       avg(CASE WHEN marks_obtained IS NOT NULL AND max_marks IS NOT NULL AND max_marks > 0
                THEN marks_obtained / max_marks END) AS mean_share
FROM result_subjects GROUP BY 1, 2
