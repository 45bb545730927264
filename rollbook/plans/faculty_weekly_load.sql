-- Slots, periods and distinct folded subjects per teacher of the timetable.
SELECT t.faculty_id, f.name, f.department, count(*) AS slots, sum(coalesce(t.period_len, 1)) AS periods,
       count(DISTINCT lower(trim(t.subject_id))) AS subjects
FROM timetable_slots t LEFT JOIN faculty f ON t.faculty_id = f.faculty_id
WHERE t.faculty_id IS NOT NULL GROUP BY 1, 2, 3
