-- First page over all messages with the default cursor.
WITH kept AS (
  SELECT id, created_at FROM message
  WHERE created_at < now() OR (created_at = now() AND id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY created_at DESC, id DESC LIMIT 10),
last AS (SELECT created_at AS next_cursor_ts, id AS next_cursor_id FROM page ORDER BY created_at, id LIMIT 1)
SELECT page.*, (SELECT count(*) FROM kept) AS total_count, last.*
FROM page CROSS JOIN last
