-- Active students of the default class (cse-c0000, s1, section a).
SELECT sbrn, name, department, semester, section FROM students
WHERE lower(coalesce(department, '')) = 'cse-c0000' AND lower(coalesce(semester, '')) = 's1'
  AND lower(coalesce(section, '')) = 'a'
  AND coalesce(status_locked, 0) = 0 AND upper(coalesce(academic_status, 'ACTIVE')) = 'ACTIVE'
