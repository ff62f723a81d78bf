-- First page of the project/Open projects of the client with the most projects.
WITH pick AS (
  SELECT client_id FROM project WHERE client_id IS NOT NULL
  GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
), cand AS (
  SELECT p.id AS project_id, p.business_name, p.created_at AS date_created, p.due_date,
         s.value AS status_value
  FROM project p
  JOIN lookup_value s ON s.id = p.status_id AND s.source_table = 'status'
   AND s.category = 'project' AND s.value = 'Open'
  WHERE p.client_id = (SELECT client_id FROM pick)
), kept AS (
  SELECT * FROM cand
  WHERE date_created < now() OR (date_created = now() AND project_id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY date_created DESC, project_id DESC LIMIT 10),
last AS (SELECT date_created AS next_cursor_ts, project_id AS next_cursor_id FROM page
         ORDER BY date_created, project_id LIMIT 1)
SELECT page.*, (SELECT count(*) FROM kept) AS total_count, last.*
FROM page CROSS JOIN last
