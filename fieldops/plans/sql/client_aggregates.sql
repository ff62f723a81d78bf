-- Per live client: invoiced, collected, project and open-project totals (true totals).
WITH inv AS (
  SELECT i.client_id,
         sum(i.amount) AS total_invoiced,
         sum(CASE WHEN s.id IS NOT NULL THEN i.amount END) AS total_collected
  FROM invoice i
  LEFT JOIN lookup_value s
    ON s.id = i.status_id AND s.source_table = 'status' AND s.category = 'invoice'
   AND s.value IN ('Paid', 'Collected')
  WHERE NOT i.is_deleted
  GROUP BY i.client_id
), prj AS (
  SELECT p.client_id, count(*) AS total_projects, count(s.id) AS open_projects
  FROM project p
  LEFT JOIN lookup_value s
    ON s.id = p.status_id AND s.source_table = 'status' AND s.value IN ('Open', 'In Progress')
  WHERE NOT p.is_deleted
  GROUP BY p.client_id
)
SELECT c.id AS client_id,
       CAST(coalesce(inv.total_invoiced, 0) AS DECIMAL(38,2)) AS total_invoiced,
       CAST(coalesce(inv.total_collected, 0) AS DECIMAL(38,2)) AS total_collected,
       CAST(coalesce(prj.total_projects, 0) AS BIGINT) AS total_projects,
       CAST(coalesce(prj.open_projects, 0) AS BIGINT) AS open_projects
FROM client c
LEFT JOIN inv ON inv.client_id = c.id
LEFT JOIN prj ON prj.client_id = c.id
WHERE NOT c.is_deleted
