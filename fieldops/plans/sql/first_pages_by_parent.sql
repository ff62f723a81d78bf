-- First message page (size 10) of every project, with per-project count and cursor.
WITH kept AS (
  SELECT project_id, id AS message_id, created_at FROM message
  WHERE created_at < now() OR (created_at = now() AND id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY created_at DESC, message_id DESC) AS rank,
         count(*) OVER (PARTITION BY project_id) AS total_count
  FROM kept
), top AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT t.project_id, t.message_id, t.created_at, CAST(t.rank AS INTEGER) AS rank,
       CAST(t.total_count AS BIGINT) AS total_count,
       l.created_at AS next_cursor_ts, l.message_id AS next_cursor_id
FROM top t
JOIN (SELECT project_id, arg_min(created_at, (created_at, message_id)) AS created_at,
             arg_min(message_id, (created_at, message_id)) AS message_id
      FROM top GROUP BY project_id) l ON l.project_id = t.project_id
