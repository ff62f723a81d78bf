-- First page of the files of the project with the most files.
WITH pick AS (
  SELECT project_id FROM document WHERE project_id IS NOT NULL
  GROUP BY project_id ORDER BY count(*) DESC, project_id LIMIT 1
), cand AS (
  SELECT id AS document_id, file_name AS title, file_extension AS type, document_type,
         created_at AS date_uploaded
  FROM document WHERE project_id = (SELECT project_id FROM pick)
), kept AS (
  SELECT * FROM cand
  WHERE date_uploaded < now() OR (date_uploaded = now() AND document_id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY date_uploaded DESC, document_id DESC LIMIT 10),
last AS (SELECT date_uploaded AS next_cursor_ts, document_id AS next_cursor_id FROM page
         ORDER BY date_uploaded, document_id LIMIT 1)
SELECT page.*, (SELECT count(*) FROM kept) AS total_count, last.*
FROM page CROSS JOIN last
