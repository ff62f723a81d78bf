-- First page of the messages of the project with the most messages.
WITH pick AS (
  SELECT project_id FROM message WHERE project_id IS NOT NULL
  GROUP BY project_id ORDER BY count(*) DESC, project_id LIMIT 1
), cand AS (
  SELECT m.id AS message_id, m.created_at, m.content, u.email AS sender_email,
         u.first_name, u.last_name,
         list_sort(list_distinct(list_filter(
           list_transform(coalesce(m.mention_emails, []::VARCHAR[]), lambda e: lower(trim(e))),
           lambda e: e IS NOT NULL AND e <> ''))) AS mentions
  FROM message m
  LEFT JOIN app_user u ON u.id = m.sender_id
  WHERE m.project_id = (SELECT project_id FROM pick)
    AND EXISTS (SELECT 1 FROM project p WHERE p.id = m.project_id)
), kept AS (
  SELECT * FROM cand
  WHERE created_at < now() OR (created_at = now() AND message_id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY created_at DESC, message_id DESC LIMIT 10),
last AS (SELECT created_at AS next_cursor_ts, message_id AS next_cursor_id FROM page
         ORDER BY created_at, message_id LIMIT 1)
SELECT page.*, (SELECT count(*) FROM kept) AS total_count, last.*
FROM page CROSS JOIN last
