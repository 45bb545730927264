-- Whether attendance for each sheet's semester, subject, section and date is stored.
WITH s AS (
  SELECT sheet_id, lower(semester) se, lower(subject) su, lower(section) sc,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
  FROM attendance_sheets
)
SELECT sheet_id,
       CASE WHEN d IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM attendance_daily a WHERE lower(a.semester) = s.se
                         AND lower(a.subject) = s.su AND lower(a.section) = s.sc AND a.class_date = s.d) END AS "exists"
FROM s
