-- Outcome of every login call as a link request.
WITH req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM api_request)
  WHERE rn = 1
),
calls AS (SELECT request_id, received_at, body.email AS email FROM req WHERE path = '/auth/login'),
users AS (SELECT lower(email) AS e, bool_and(is_blacklisted) AS all_bl FROM app_user GROUP BY 1),
r AS (
  SELECT c.*, CASE WHEN c.email IS NULL OR c.email = '' THEN 'missing_email'
                   WHEN u.e IS NULL THEN 'unknown_user'
                   WHEN u.all_bl THEN 'blacklisted' END AS reason
  FROM calls c LEFT JOIN users u ON u.e = lower(c.email)
)
SELECT request_id, reason, CASE WHEN reason IS NULL THEN email END AS user_email,
       CASE WHEN reason IS NULL THEN 'login' END AS purpose,
       CASE WHEN reason IS NULL THEN received_at + INTERVAL 24 HOUR END AS expires_at
FROM r
