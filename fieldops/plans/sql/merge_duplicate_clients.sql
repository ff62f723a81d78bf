-- Each client with the account that survives its company's merge and the rows that leave it.
WITH live AS (
  SELECT id, created_at, lower(trim(regexp_replace(company_name, '[ \t\n\r]+', ' ', 'g'))) AS key
  FROM client WHERE NOT is_deleted
), merged AS (
  SELECT id AS client_id, first_value(id) OVER (PARTITION BY key ORDER BY created_at, id) AS survivor_id
  FROM live WHERE key <> '' QUALIFY survivor_id <> id
)
SELECT c.id AS client_id, coalesce(m.survivor_id, c.id) AS survivor_id,
       CASE WHEN m.client_id IS NULL THEN 0 ELSE (SELECT count(*) FROM project x WHERE x.client_id = c.id) END AS projects,
       CASE WHEN m.client_id IS NULL THEN 0 ELSE (SELECT count(*) FROM invoice x WHERE x.client_id = c.id) END AS invoices,
       CASE WHEN m.client_id IS NULL THEN 0 ELSE (SELECT count(*) FROM quote x WHERE x.client_id = c.id) END AS quotes,
       CASE WHEN m.client_id IS NULL THEN 0 ELSE (SELECT count(*) FROM document x WHERE x.client_id = c.id) END AS documents,
       CASE WHEN m.client_id IS NULL THEN 0 ELSE (SELECT count(*) FROM app_user x WHERE x.client_id = c.id) END AS users,
       CASE WHEN m.client_id IS NULL THEN 0 ELSE (SELECT count(*) FROM client_password x WHERE x.client_id = c.id) END AS passwords,
       CASE WHEN m.client_id IS NULL THEN 0 ELSE (
         SELECT count(*) FROM access_rule x WHERE x.ptype = 'g' AND x.v1 = 'account_manager_client' AND x.v2 = c.id)
       END AS manager_edges
FROM client c LEFT JOIN merged m ON m.client_id = c.id
