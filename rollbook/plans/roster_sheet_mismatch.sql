-- Sheet entries naming students not on that class's roster: unknown roll number, or not on the roster.
WITH e AS (
  SELECT s.sheet_id, u.pos - 1 AS position, u.e.sbrn AS sbrn, s.department, s.semester, s.section
  FROM attendance_sheets s, unnest(s.attendance) WITH ORDINALITY AS u(e, pos)
)
SELECT e.sheet_id, e.position::INTEGER AS position, e.sbrn,
       CASE WHEN NOT EXISTS (SELECT 1 FROM students st WHERE st.sbrn = e.sbrn) THEN 'unknown' ELSE 'not_on_roster' END AS reason
FROM e
WHERE NOT EXISTS (
  SELECT 1 FROM students st
  WHERE st.sbrn = e.sbrn
    AND lower(coalesce(st.department, '')) = lower(e.department)
    AND lower(coalesce(st.semester, '')) = lower(e.semester)
    AND (lower(e.section) = 'all' OR lower(coalesce(st.section, '')) = lower(e.section))
    AND coalesce(st.status_locked, 0) = 0 AND upper(coalesce(st.academic_status, 'ACTIVE')) = 'ACTIVE')
