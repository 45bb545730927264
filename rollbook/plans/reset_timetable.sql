-- Slots left after the desktop reset requests (department and semester lower-cased, not trimmed).
WITH req AS (
  SELECT DISTINCT lower(payload::JSON ->> 'department') AS d, lower(payload::JSON ->> 'semester') AS s
  FROM sync_uploads
  WHERE route = 'reset_timetable' AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
)
SELECT * FROM timetable_slots t
WHERE NOT EXISTS (SELECT 1 FROM req WHERE req.d = lower(t.department) AND req.s = lower(t.semester))
