-- Distinct non-NULL departments of students, byte-exact.
SELECT DISTINCT department FROM students WHERE department IS NOT NULL
