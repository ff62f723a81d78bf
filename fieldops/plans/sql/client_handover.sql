-- Records of each client per table.
WITH owned AS (
  SELECT id AS client_id, 'client' AS table_name, created_at AS made_at FROM client
  UNION ALL SELECT client_id, 'project', created_at FROM project
  UNION ALL SELECT client_id, 'invoice', created_at FROM invoice
  UNION ALL SELECT client_id, 'quote', created_at FROM quote
  UNION ALL SELECT client_id, 'app_user', created_at FROM app_user
  UNION ALL SELECT coalesce(d.client_id, p.client_id), 'document', d.created_at
    FROM document d LEFT JOIN project p ON p.id = d.project_id
  UNION ALL SELECT p.client_id, 'message', m.created_at FROM message m JOIN project p ON p.id = m.project_id
  UNION ALL SELECT u.client_id, 'onboarding_form', f.submitted_at
    FROM (SELECT DISTINCT submission_id, submitted_at, email FROM onboarding_form) f
    JOIN (SELECT DISTINCT client_id, lower(email) AS email FROM app_user) u ON u.email = lower(f.email)
)
SELECT client_id, table_name, count(*) AS records, min(made_at) AS first_at, max(made_at) AS last_at
FROM owned WHERE client_id IN (SELECT id FROM client) GROUP BY ALL
