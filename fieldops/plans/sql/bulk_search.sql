-- Live-only global search (limit 10) for every distinct logged search term.
WITH corpus AS (
  SELECT 'project' AS source_table, p.id AS record_id,
  concat_ws(' ',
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
    coalesce(sn.value, '')) AS search_text, p.is_deleted
  FROM project p
  LEFT JOIN client c ON c.id = p.client_id AND NOT c.is_deleted
  LEFT JOIN app_user u ON u.id = p.assignee_id AND NOT u.is_deleted
  LEFT JOIN lookup_value pr ON pr.id = p.priority_id AND pr.source_table = 'project_priority'
  LEFT JOIN lookup_value ty ON ty.id = p.type_id AND ty.source_table = 'project_type'
  LEFT JOIN lookup_value tr ON tr.id = p.trade_id AND tr.source_table = 'project_trade'
  LEFT JOIN lookup_value st ON st.id = p.status_id AND st.source_table = 'status' AND st.category = 'project'
  LEFT JOIN lookup_value sn ON sn.id = p.state_id AND sn.source_table = 'state'
  UNION ALL
  SELECT 'client' AS source_table, id AS record_id,
         concat_ws(' ', coalesce(company_name, ''), coalesce(poc_first_name, ''),
                   coalesce(poc_last_name, ''), coalesce(address_line_1, ''),
                   coalesce(address_line_2, ''), coalesce(city, ''), coalesce(zip_code, '')) AS search_text, is_deleted
  FROM client
  UNION ALL
  SELECT 'document', id, concat_ws(' ', coalesce(file_name, ''), coalesce(file_extension, '')), is_deleted
  FROM document
  UNION ALL
  SELECT 'quote', id, coalesce(CAST(amount AS VARCHAR), ''), is_deleted FROM quote
  UNION ALL
  SELECT 'invoice', id, concat_ws(' ', coalesce(CAST(amount AS VARCHAR), ''),
                                  coalesce(CAST(issuance_date AS VARCHAR), '')), is_deleted
  FROM invoice
  UNION ALL
  SELECT 'message', id, coalesce(content, ''), is_deleted FROM message
),
terms AS (SELECT DISTINCT body.term AS term FROM api_request
           WHERE path = '/global-search' AND body.term IS NOT NULL),
pats AS (SELECT term, CASE WHEN length(term) < 3 OR regexp_matches(lower(term), '(?s)(^|[^\\])(\\\\)*\\$') THEN NULL
       ELSE '%' || regexp_replace(lower(term), '(?s)(\\[%_\\])|\\(.)', '\1\2', 'g') || '%' END AS pattern FROM terms),
m AS (
  SELECT p.term, c.source_table, c.record_id,
         row_number() OVER (PARTITION BY p.term ORDER BY c.source_table, c.record_id) AS rank
  FROM pats p JOIN corpus c
    ON p.pattern IS NOT NULL AND NOT c.is_deleted
   AND lower(c.search_text) LIKE p.pattern ESCAPE '\'
)
SELECT term, CAST(rank AS INTEGER) AS rank, source_table, record_id FROM m WHERE rank <= 10
