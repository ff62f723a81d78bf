-- Emails of the notifications that have a triggering user; the body's layout is open, so
-- this states its fixed opening and the content line only.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts DESC, props DESC NULLS LAST) AS rn
    FROM events) WHERE rn = 1
)
SELECT printf('%08x-0000-4000-8000-%012x', 11, event_id) AS notification_id,
       'user' || CAST(user_id AS VARCHAR) || '@example.com' AS recipient,
       'New Notification: ' || event_type AS subject
FROM latest
WHERE event_type <> 'error' AND user_id IS NOT NULL
