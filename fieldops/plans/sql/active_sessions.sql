-- Sessions live at the last logged instant.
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
links AS (
  SELECT token, min(user_email) AS user_email FROM magic_link
  WHERE token IS NOT NULL AND token <> '' GROUP BY token
), state AS (
  SELECT f.session_jti, f.fi_t AS issued_at, l.user_email,
         (SELECT max(n.received_at) FROM renewals n WHERE n.session_jti = f.session_jti) + INTERVAL 24 HOUR AS expires_at,
         r.fr_t AS revoked_at
  FROM fi f LEFT JOIN fr r ON r.session_jti = f.session_jti LEFT JOIN links l ON l.token = f.fi_token
),
last_seen AS (SELECT max(received_at) AS as_of FROM api_request)
SELECT s.session_jti, s.user_email, s.expires_at FROM state s, last_seen
WHERE s.revoked_at IS NULL AND s.expires_at > last_seen.as_of
