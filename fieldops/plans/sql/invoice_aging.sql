-- Open receivables per client and aging bucket at the newest invoice's creation time.
WITH ref_day AS (SELECT CAST(timezone('UTC', max(created_at)) AS DATE) AS d FROM invoice),
open_rows AS (
  SELECT i.client_id, i.amount, date_diff('day', i.due_date, ref_day.d) AS days
  FROM invoice i, ref_day
  WHERE NOT i.is_deleted AND NOT EXISTS (
    SELECT 1 FROM lookup_value s WHERE s.id = i.status_id AND s.source_table = 'status'
      AND s.category = 'invoice' AND s.value IN ('Paid', 'Collected'))
)
SELECT client_id,
       CASE WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' WHEN days >= 91 THEN '90+' END AS bucket,
       CAST(count(*) AS BIGINT) AS invoices, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM open_rows GROUP BY ALL
