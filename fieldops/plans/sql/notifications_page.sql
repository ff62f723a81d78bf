-- First page (size 10) of the notifications built from the event stream.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY ts DESC, props DESC NULLS LAST) AS rn
    FROM events) WHERE rn = 1
), cand AS (
  SELECT printf('%08x-0000-4000-8000-%012x', 11, event_id) AS id,
         event_type AS triggered_by_category,
         CASE WHEN event_type = 'error' THEN NULL
              ELSE 'user' || CAST(user_id AS VARCHAR) || '@example.com' END AS triggered_by_user,
         props AS content, false AS isprocessed,
         timezone('UTC', ts) AS created_at
  FROM latest
), kept AS (
  SELECT * FROM cand
  WHERE created_at < now() OR (created_at = now() AND id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY created_at DESC, id DESC LIMIT 10),
last AS (SELECT created_at AS next_cursor_ts, id AS next_cursor_id FROM page ORDER BY created_at, id LIMIT 1)
SELECT page.*, (SELECT count(*) FROM kept) AS total_count, last.*
FROM page CROSS JOIN last
