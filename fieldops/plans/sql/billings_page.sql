-- First page of billing-category invoices with their file details.
WITH cand AS (
  SELECT i.id AS invoice_id, i.number, i.issuance_date, i.due_date, i.created_at AS date_created,
         i.amount, s.value AS status_value, i.file_id
  FROM invoice i
  JOIN lookup_value s ON s.id = i.status_id AND s.source_table = 'status' AND s.category = 'billing'
), kept AS (
  SELECT * FROM cand
  WHERE date_created < now() OR (date_created = now() AND invoice_id < 'ffffffff-ffff-ffff-ffff-ffffffffffff')
), page AS (SELECT * FROM kept ORDER BY date_created DESC, invoice_id DESC LIMIT 10),
last AS (SELECT date_created AS next_cursor_ts, invoice_id AS next_cursor_id FROM page
         ORDER BY date_created, invoice_id LIMIT 1)
SELECT p.invoice_id, p.number, p.issuance_date, p.due_date, p.date_created, p.amount,
       p.status_value, d.file_url, d.file_name, d.file_extension, d.document_type,
       (SELECT count(*) FROM kept) AS total_count, last.next_cursor_ts, last.next_cursor_id
FROM page p CROSS JOIN last LEFT JOIN document d ON d.id = p.file_id
