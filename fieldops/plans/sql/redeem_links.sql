-- Outcome of every link-redeeming attempt.
WITH req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM api_request)
  WHERE rn = 1
),
att AS (
  SELECT request_id, received_at, body.token AS token FROM req
  WHERE path IN ('/auth/validate-login-token', '/auth/validate-signup-token') AND body.token IS NOT NULL
), links AS (
  SELECT token, min(uuid) AS link_uuid, arg_min(consumed, uuid) AS consumed, arg_min(expires_at, uuid) AS expires_at
  FROM magic_link WHERE token IS NOT NULL AND token <> '' GROUP BY token
), m AS (
  SELECT a.*, l.link_uuid, l.consumed, l.expires_at FROM att a LEFT JOIN links l ON l.token = a.token
), firsts AS (
  SELECT link_uuid, arg_min(received_at, (received_at, request_id)) AS rt,
         arg_min(request_id, (received_at, request_id)) AS rr
  FROM m WHERE link_uuid IS NOT NULL AND NOT consumed AND expires_at >= received_at GROUP BY link_uuid
), o AS (
  SELECT m.request_id, m.link_uuid, m.received_at,
         CASE WHEN m.link_uuid IS NULL THEN 'unknown'
              WHEN m.consumed THEN 'consumed'
              WHEN f.rt IS NOT NULL AND (m.received_at > f.rt OR (m.received_at = f.rt AND m.request_id > f.rr)) THEN 'already_used'
              WHEN m.expires_at < m.received_at THEN 'expired'
              ELSE 'redeemed' END AS outcome
  FROM m LEFT JOIN firsts f ON f.link_uuid = m.link_uuid
)
SELECT request_id, link_uuid, outcome,
       CASE WHEN outcome = 'redeemed' THEN received_at + INTERVAL 24 HOUR END AS session_expires_at
FROM o
