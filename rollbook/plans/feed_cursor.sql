-- Row count and next cursor of the students feed with no cursor.
SELECT count(*) AS count, max(last_updated) AS latest_sync FROM students
