-- Key values held by two or more rows.
SELECT table_name, rule, key_value, CAST(n AS BIGINT) AS n FROM (
  SELECT 'lookup_value' AS table_name, 'primary' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM lookup_value WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'client' AS table_name, 'primary' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM client WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'app_user' AS table_name, 'primary' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM app_user WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'project' AS table_name, 'primary' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM project WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'document' AS table_name, 'primary' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM document WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'invoice' AS table_name, 'primary' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM invoice WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'quote' AS table_name, 'primary' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM quote WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'message' AS table_name, 'primary' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM message WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'magic_link' AS table_name, 'primary' AS rule, CAST(uuid AS VARCHAR) AS key_value, count(*) AS n FROM magic_link WHERE uuid IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'access_rule' AS table_name, 'primary' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM access_rule WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'invoice', 'invoice_number', CAST(number AS VARCHAR), count(*) FROM invoice WHERE number IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'quote', 'quote_number', CAST(number AS VARCHAR), count(*) FROM quote WHERE number IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'app_user', 'user_email', lower(email), count(*) FROM app_user WHERE email IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'lookup_value', 'lookup_value', concat_ws('|', coalesce(replace(replace(source_table, '\', '\\'), '|', '\|'), '\N'), coalesce(replace(replace(category, '\', '\\'), '|', '\|'), '\N'), coalesce(replace(replace(value, '\', '\\'), '|', '\|'), '\N')), count(*) FROM lookup_value GROUP BY source_table, category, value HAVING count(*) > 1
  UNION ALL SELECT 'lookup_value', 'priority_color', color, count(*) FROM lookup_value WHERE source_table = 'project_priority' AND color IS NOT NULL GROUP BY 3 HAVING count(*) > 1
)
