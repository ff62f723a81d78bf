-- Quotes and money by month, trade and state of the work order, with all subtotals.
WITH q AS (
  SELECT CAST(date_trunc('month', quote.created_at) AS DATE) AS month, coalesce(trade.value, '') AS trade,
         coalesce(st.value, '') AS state, quote.amount, s.value AS status
  FROM quote
  LEFT JOIN project p ON p.id = quote.project_id
  LEFT JOIN lookup_value trade ON trade.id = p.trade_id AND trade.source_table = 'project_trade'
  LEFT JOIN lookup_value st ON st.id = p.state_id AND st.source_table = 'state'
  LEFT JOIN lookup_value s ON s.id = quote.status_id AND s.source_table = 'status' AND s.category = 'quote'
  WHERE NOT quote.is_deleted
)
SELECT month, trade, state, count(*) AS quotes, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       count(*) FILTER (status = 'Approved') AS approved,
       CAST(coalesce(sum(amount) FILTER (status = 'Approved'), 0) AS DECIMAL(38,2)) AS approved_amount,
       count(*) FILTER (status = 'Rejected') AS rejected,
       count(*) FILTER (status = 'Approved') / nullif(count(*) FILTER (status IN ('Approved', 'Rejected')), 0) AS approval_rate
FROM q GROUP BY CUBE (month, trade, state)
HAVING count(*) > 0
