-- First page of the quote-category quotes of the project with the most quotes.
WITH pick AS (
  SELECT project_id FROM quote WHERE project_id IS NOT NULL
  GROUP BY project_id ORDER BY count(*) DESC, project_id LIMIT 1
), cand AS (
  SELECT q.id AS quote_id, q.number, q.created_at AS date_created, q.amount, s.value AS status
  FROM quote q
  JOIN lookup_value s ON s.id = q.status_id AND s.source_table = 'status' AND s.category = 'quote'
  WHERE q.project_id = (SELECT project_id FROM pick)
), kept AS (
  SELECT * FROM cand
  WHERE date_created < now() OR (date_created = now() AND quote_id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY date_created DESC, quote_id DESC LIMIT 10),
last AS (SELECT date_created AS next_cursor_ts, quote_id AS next_cursor_id FROM page
         ORDER BY date_created, quote_id LIMIT 1)
SELECT page.*, (SELECT count(*) FROM kept) AS total_count, last.*
FROM page CROSS JOIN last
