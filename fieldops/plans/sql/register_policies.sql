-- Outcome of each successful create-endpoint call.
WITH req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM api_request)
  WHERE rn = 1
),
calls AS (
  SELECT request_id, received_at, body.target_path AS path FROM req
  WHERE path = '/admin/create-endpoint' AND status_code = 200
), fresh AS (
  SELECT path, arg_min(request_id, (received_at, request_id)) AS first_id
  FROM calls
  WHERE starts_with(path, '/') AND path NOT IN (SELECT v2 FROM access_rule WHERE ptype = 'p' AND v2 IS NOT NULL)
  GROUP BY path
)
SELECT c.request_id, c.path,
       CASE WHEN c.path IS NULL OR NOT starts_with(c.path, '/') THEN 'not_a_path'
            WHEN f.first_id = c.request_id THEN 'added' ELSE 'exists' END AS outcome
FROM calls c LEFT JOIN fresh f ON f.path = c.path
