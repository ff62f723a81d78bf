-- Newest ten live projects whose search text matches the most searched logged term.
WITH pick AS (
  SELECT body.term AS term FROM api_request
  WHERE path = '/global-search' AND body.term IS NOT NULL AND length(body.term) >= 3
  GROUP BY body.term ORDER BY count(*) DESC, body.term LIMIT 1
),
pat AS (SELECT CASE WHEN length(term) < 3 OR regexp_matches(lower(term), '(?s)(^|[^\\])(\\\\)*\\$') THEN NULL
       ELSE '%' || regexp_replace(lower(term), '(?s)(\\[%_\\])|\\(.)', '\1\2', 'g') || '%' END AS pattern FROM pick),
texts AS (
  SELECT p.id, p.business_name, p.created_at, concat_ws(' ',
      coalesce(p.business_name, ''),
      coalesce(p.address, ''),
      coalesce(p.address_line1, ''),
      coalesce(p.address_line2, ''),
      coalesce(p.city, ''),
      coalesce(p.zip_code, ''),
      coalesce(CAST(p.nte AS VARCHAR), ''),
      coalesce(CAST(p.due_date AS VARCHAR), ''),
      coalesce(CAST(p.date_received AS VARCHAR), ''),
      coalesce(p.scope_of_work, ''),
      coalesce(p.special_notes, ''),
      coalesce(p.visit_notes, ''),
      coalesce(p.planned_resolution, ''),
      coalesce(p.material_parts_needed, ''),
      coalesce(c.poc_first_name || ' ' || c.poc_last_name, ''),
      coalesce(u.first_name || ' ' || u.last_name, ''),
      coalesce(pr.value, ''),
      coalesce(ty.value, ''),
      coalesce(tr.value, ''),
      coalesce(st.value, ''),
      coalesce(sn.value, '')) AS search_text
  FROM project p
  LEFT JOIN client c ON c.id = p.client_id AND NOT c.is_deleted
  LEFT JOIN app_user u ON u.id = p.assignee_id AND NOT u.is_deleted
  LEFT JOIN lookup_value pr ON pr.id = p.priority_id AND pr.source_table = 'project_priority'
  LEFT JOIN lookup_value ty ON ty.id = p.type_id AND ty.source_table = 'project_type'
  LEFT JOIN lookup_value tr ON tr.id = p.trade_id AND tr.source_table = 'project_trade'
  LEFT JOIN lookup_value st ON st.id = p.status_id AND st.source_table = 'status' AND st.category = 'project'
  LEFT JOIN lookup_value sn ON sn.id = p.state_id AND sn.source_table = 'state'
  WHERE NOT p.is_deleted
)
SELECT t.id, t.business_name, t.created_at, t.search_text FROM texts t, pat
WHERE lower(t.search_text) LIKE pat.pattern ESCAPE '\'
ORDER BY t.created_at DESC, t.id DESC LIMIT 10
