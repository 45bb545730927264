-- Sheets listing a student more than once: how often, whether the values disagree, and the first value.
WITH e AS (
  SELECT s.sheet_id, u.pos AS pos, u.e.sbrn AS sbrn, u.e.present AS present
  FROM attendance_sheets s, unnest(s.attendance) WITH ORDINALITY AS u(e, pos)
)
SELECT sheet_id, sbrn, count(*)::INTEGER AS entries, count(DISTINCT present) > 1 AS conflicting,
       arg_min(present, pos) AS kept
FROM e GROUP BY 1, 2 HAVING count(*) > 1
