-- One sign-in email per accepted login call, without its link, whose token is secret.
WITH req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM api_request)
  WHERE rn = 1
), calls AS (SELECT request_id, body.email AS email FROM req WHERE path = '/auth/login'),
users AS (SELECT lower(email) AS e, bool_and(is_blacklisted) AS all_bl FROM app_user GROUP BY 1)
SELECT c.request_id, c.email AS recipient, 'Sign In To Your Account' AS subject
FROM calls c JOIN users u ON u.e = lower(c.email)
WHERE c.email IS NOT NULL AND c.email <> '' AND NOT u.all_bl
