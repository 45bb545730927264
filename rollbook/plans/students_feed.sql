-- Every student row in the 25 download columns (no cursor).
SELECT sbrn, name, semester, section, department, session_year, mobile_no, father_name, district, photo, dob,
       address, state, pincode, gender, sr_no, course, batch, admission_date, year_semester, academic_status,
       last_updated, version, is_deleted, deleted_at
FROM students
