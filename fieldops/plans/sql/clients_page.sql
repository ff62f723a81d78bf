-- First page (size 10, default cursor) of typed, client-status clients with collected revenue.
WITH cand AS (
  SELECT c.id, c.company_name, c.created_at, t.value AS type_value, c.status_id,
         s.value AS status_value
  FROM client c
  JOIN lookup_value t ON t.id = c.type_id AND t.source_table = 'client_type'
  JOIN lookup_value s ON s.id = c.status_id AND s.source_table = 'status' AND s.category = 'client'
), kept AS (
  SELECT * FROM cand
  WHERE created_at < now() OR (created_at = now() AND id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (
  SELECT * FROM kept ORDER BY created_at DESC, id DESC LIMIT 10
), last AS (
  SELECT created_at AS next_cursor_ts, id AS next_cursor_id FROM page ORDER BY created_at, id LIMIT 1
), collected AS (
  SELECT i.client_id, sum(i.amount) AS total_collected
  FROM invoice i
  JOIN lookup_value s ON s.id = i.status_id AND s.source_table = 'status'
   AND s.category = 'invoice' AND s.value IN ('Paid', 'Collected')
  JOIN client c ON c.id = i.client_id AND NOT c.is_deleted
  WHERE NOT i.is_deleted
  GROUP BY i.client_id
)
SELECT p.id, p.company_name, p.created_at, p.type_value, p.status_id, p.status_value,
       CAST(coalesce(col.total_collected, 0) AS DECIMAL(38,2)) AS total_revenue,
       (SELECT count(*) FROM kept) AS total_count, last.next_cursor_ts, last.next_cursor_id
FROM page p CROSS JOIN last LEFT JOIN collected col ON col.client_id = p.id
