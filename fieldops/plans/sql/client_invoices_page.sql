-- First page of the invoice-category invoices of the client with the most invoices.
WITH pick AS (
  SELECT client_id FROM invoice WHERE client_id IS NOT NULL
  GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
), cand AS (
  SELECT i.id AS invoice_id, i.number, i.created_at AS date_created, i.issuance_date, i.amount,
         s.value AS status_value
  FROM invoice i
  JOIN lookup_value s ON s.id = i.status_id AND s.source_table = 'status' AND s.category = 'invoice'
  WHERE i.client_id = (SELECT client_id FROM pick)
), kept AS (
  SELECT * FROM cand
  WHERE date_created < now() OR (date_created = now() AND invoice_id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY date_created DESC, invoice_id DESC LIMIT 10),
last AS (SELECT date_created AS next_cursor_ts, invoice_id AS next_cursor_id FROM page
         ORDER BY date_created, invoice_id LIMIT 1)
SELECT page.*, (SELECT count(*) FROM kept) AS total_count, last.*
FROM page CROSS JOIN last
