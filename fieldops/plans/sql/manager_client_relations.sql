-- Distinct (manager, client) pairs naming a known client, with the company name.
WITH pairs AS (
  SELECT DISTINCT lower(v0) AS account_manager, v2 AS client_id
  FROM access_rule
  WHERE ptype = 'g' AND v1 = 'account_manager_client'
    AND v0 IS NOT NULL AND v0 <> '' AND v2 IS NOT NULL AND v2 <> ''
)
SELECT p.account_manager, p.client_id, c.company_name
FROM pairs p JOIN client c ON c.id = p.client_id
ORDER BY 1, 2
