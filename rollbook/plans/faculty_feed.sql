-- Every faculty row (no cursor).
SELECT faculty_id, name, department, mobile, email, designation, last_updated, version, is_deleted FROM faculty
