-- Every slot in the 12 download columns (no cursor).
SELECT department, semester, section, day, period_no, period_len, type, subject_id, faculty_id, room, last_updated,
       version
FROM timetable_slots
