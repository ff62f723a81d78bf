-- First page of the insurance files of the client with the most such files.
WITH pick AS (
  SELECT client_id FROM document WHERE client_id IS NOT NULL AND purpose = 'insurance'
  GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
), cand AS (
  SELECT id AS document_id, file_name AS title, file_extension AS type, document_type,
         created_at AS date_uploaded
  FROM document WHERE client_id = (SELECT client_id FROM pick) AND purpose = 'insurance'
), kept AS (
  SELECT * FROM cand
  WHERE date_uploaded < now() OR (date_uploaded = now() AND document_id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY date_uploaded DESC, document_id DESC LIMIT 10),
last AS (SELECT date_uploaded AS next_cursor_ts, document_id AS next_cursor_id FROM page
         ORDER BY date_uploaded, document_id LIMIT 1)
SELECT page.*, (SELECT count(*) FROM kept) AS total_count, last.*
FROM page CROSS JOIN last
