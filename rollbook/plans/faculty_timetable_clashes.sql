-- Teachers scheduled for two different classes in one weekday period.
SELECT faculty_id, lower(trim(day)) AS day, period_no,
       count(DISTINCT (lower(trim(department)), lower(trim(semester)), lower(trim(section)))) AS classes,
       list_sort(list(id)) AS slot_ids
FROM timetable_slots WHERE faculty_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT (lower(trim(department)), lower(trim(semester)), lower(trim(section)))) > 1
