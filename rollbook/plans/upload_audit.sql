-- Uploads, records, invalid payloads and copies per client, route and day of receipt.
WITH r AS (
  SELECT client_id, route, received_at::DATE AS day, upload_id, seq, count(*) AS n,
         max(CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN 0 ELSE 1 END) AS bad
  FROM sync_uploads GROUP BY 1, 2, 3, 4, 5
)
SELECT client_id, route, day, count(DISTINCT upload_id) AS uploads, count(*) AS records, sum(bad) AS invalid,
       sum(n - 1) AS copies
FROM r GROUP BY 1, 2, 3
