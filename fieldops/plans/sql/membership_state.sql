-- Members of the session set and the blacklist after all changes.
WITH req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM api_request)
  WHERE rn = 1
),
ev AS (
  SELECT request_id, received_at, session_jti, body.token AS token,
         CASE WHEN path IN ('/auth/validate-login-token', '/auth/validate-signup-token')
                   AND status_code = 200 AND session_jti IS NOT NULL THEN 'issue'
              WHEN path = '/auth/refresh-session' AND status_code = 200 AND session_jti IS NOT NULL THEN 'refresh'
              WHEN path = '/auth/revoke' AND session_jti IS NOT NULL THEN 'revoke' END AS kind
  FROM req
), fi AS (
  SELECT session_jti, arg_min(received_at, (received_at, request_id)) AS fi_t,
         arg_min(request_id, (received_at, request_id)) AS fi_r,
         arg_min(token, (received_at, request_id)) AS fi_token
  FROM ev WHERE kind = 'issue' GROUP BY session_jti
), fr AS (
  SELECT e.session_jti, arg_min(e.received_at, (e.received_at, e.request_id)) AS fr_t,
         arg_min(e.request_id, (e.received_at, e.request_id)) AS fr_r
  FROM ev e JOIN fi f ON f.session_jti = e.session_jti
  WHERE e.kind = 'revoke' AND (e.received_at > f.fi_t OR (e.received_at = f.fi_t AND e.request_id > f.fi_r))
  GROUP BY e.session_jti
), renewals AS (
  SELECT e.session_jti, e.received_at
  FROM ev e JOIN fi f ON f.session_jti = e.session_jti LEFT JOIN fr r ON r.session_jti = e.session_jti
  WHERE e.kind IN ('issue', 'refresh')
    AND (e.received_at > f.fi_t OR (e.received_at = f.fi_t AND e.request_id >= f.fi_r))
    AND (r.fr_t IS NULL OR e.received_at < r.fr_t OR (e.received_at = r.fr_t AND e.request_id < r.fr_r))
),
changes AS (
  SELECT 'sessions' AS set_name, session_jti AS key, CASE WHEN kind = 'issue' THEN 'add' ELSE 'remove' END AS op,
         received_at AS t, request_id AS r
  FROM ev WHERE kind IN ('issue', 'revoke')
  UNION ALL
  SELECT 'blacklist', lower(body.email), CASE WHEN path = '/admin/blacklist' THEN 'add' ELSE 'remove' END,
         received_at, request_id
  FROM req WHERE path IN ('/admin/blacklist', '/admin/unblacklist') AND status_code = 200
    AND body.email IS NOT NULL AND body.email <> ''
  UNION ALL
  SELECT 'blacklist', lower(email), 'add', NULL, NULL FROM app_user WHERE is_blacklisted
), last AS (
  SELECT set_name, key,
         arg_max(op, (coalesce(t, TIMESTAMPTZ '0001-01-01 00:00:00+00'), coalesce(r, -9223372036854775808))) AS op
  FROM changes GROUP BY set_name, key
)
SELECT set_name, key FROM last WHERE op = 'add'
