-- Folded keys covering more than one byte-distinct key, per table.
WITH k AS (
  SELECT 'attendance_daily' AS table_name,
         concat_ws('|', coalesce(lower(trim(sbrn)), ''), coalesce(lower(trim(subject_id)), ''),
                   coalesce(lower(trim(semester)), ''), coalesce(lower(trim(section)), ''),
                   coalesce(strftime(class_date, '%Y-%m-%d'), '')) AS folded_key,
         (sbrn, subject_id, semester, section, class_date)::VARCHAR AS exact_key
  FROM attendance_daily
  UNION ALL
  SELECT 'timetable_slots',
         concat_ws('|', coalesce(lower(trim(department)), ''), coalesce(lower(trim(semester)), ''),
                   coalesce(lower(trim(section)), ''), coalesce(lower(trim(day)), ''), coalesce(period_no::VARCHAR, '')),
         (department, semester, section, day, period_no)::VARCHAR
  FROM timetable_slots
  UNION ALL
  SELECT 'subjects',
         concat_ws('|', coalesce(lower(trim(subject_id)), ''), coalesce(lower(trim(semester)), ''),
                   coalesce(lower(trim(department)), '')),
         (subject_id, semester, department)::VARCHAR
  FROM subjects
  UNION ALL
  SELECT 'semester_dates', concat_ws('|', coalesce(lower(trim(department)), ''), coalesce(lower(trim(semester)), '')),
         (department, semester)::VARCHAR
  FROM semester_dates
  UNION ALL
  SELECT 'students', coalesce(lower(trim(sbrn)), ''), sbrn FROM students
)
SELECT table_name, folded_key, count(DISTINCT exact_key) AS variants, count(*) AS rows
FROM k GROUP BY 1, 2 HAVING count(DISTINCT exact_key) > 1
