-- The default class year's Monday slots, matched lower-cased without trimming.
SELECT section, period_no, subject_id, faculty_id, room FROM timetable_slots
WHERE lower(department) = 'cse-c0000' AND lower(semester) = 's1' AND lower(day) = 'mon'
