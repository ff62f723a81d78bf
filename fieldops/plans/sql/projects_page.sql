-- First page of projects of known clients with a project-category status.
WITH cand AS (
  SELECT p.id, p.client_id, p.business_name, p.due_date, p.created_at, c.company_name,
         s.value AS status_value
  FROM project p
  JOIN client c ON c.id = p.client_id
  JOIN lookup_value s ON s.id = p.status_id AND s.source_table = 'status' AND s.category = 'project'
), kept AS (
  SELECT * FROM cand
  WHERE created_at < now() OR (created_at = now() AND id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY created_at DESC, id DESC LIMIT 10),
last AS (SELECT created_at AS next_cursor_ts, id AS next_cursor_id FROM page ORDER BY created_at, id LIMIT 1)
SELECT page.*, (SELECT count(*) FROM kept) AS total_count, last.*
FROM page CROSS JOIN last
