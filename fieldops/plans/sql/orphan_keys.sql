-- Non-null foreign keys with no parent row.
SELECT DISTINCT * FROM (
  SELECT 'client', CAST(c.id AS VARCHAR), 'type_id', c.type_id FROM client c WHERE c.type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.type_id AND p.source_table = 'client_type')
  UNION ALL SELECT 'client', CAST(c.id AS VARCHAR), 'status_id', c.status_id FROM client c WHERE c.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.status_id AND p.source_table = 'status')
  UNION ALL SELECT 'client', CAST(c.id AS VARCHAR), 'state_id', c.state_id FROM client c WHERE c.state_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.state_id AND p.source_table = 'state')
  UNION ALL SELECT 'project', CAST(c.id AS VARCHAR), 'priority_id', c.priority_id FROM project c WHERE c.priority_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.priority_id AND p.source_table = 'project_priority')
  UNION ALL SELECT 'project', CAST(c.id AS VARCHAR), 'type_id', c.type_id FROM project c WHERE c.type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.type_id AND p.source_table = 'project_type')
  UNION ALL SELECT 'project', CAST(c.id AS VARCHAR), 'trade_id', c.trade_id FROM project c WHERE c.trade_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.trade_id AND p.source_table = 'project_trade')
  UNION ALL SELECT 'project', CAST(c.id AS VARCHAR), 'status_id', c.status_id FROM project c WHERE c.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.status_id AND p.source_table = 'status')
  UNION ALL SELECT 'project', CAST(c.id AS VARCHAR), 'state_id', c.state_id FROM project c WHERE c.state_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.state_id AND p.source_table = 'state')
  UNION ALL SELECT 'invoice', CAST(c.id AS VARCHAR), 'status_id', c.status_id FROM invoice c WHERE c.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.status_id AND p.source_table = 'status')
  UNION ALL SELECT 'quote', CAST(c.id AS VARCHAR), 'status_id', c.status_id FROM quote c WHERE c.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_value p WHERE p.id = c.status_id AND p.source_table = 'status')
  UNION ALL SELECT 'project', CAST(c.id AS VARCHAR), 'client_id', c.client_id FROM project c WHERE c.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.id = c.client_id)
  UNION ALL SELECT 'invoice', CAST(c.id AS VARCHAR), 'client_id', c.client_id FROM invoice c WHERE c.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.id = c.client_id)
  UNION ALL SELECT 'quote', CAST(c.id AS VARCHAR), 'client_id', c.client_id FROM quote c WHERE c.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.id = c.client_id)
  UNION ALL SELECT 'document', CAST(c.id AS VARCHAR), 'client_id', c.client_id FROM document c WHERE c.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.id = c.client_id)
  UNION ALL SELECT 'app_user', CAST(c.id AS VARCHAR), 'client_id', c.client_id FROM app_user c WHERE c.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.id = c.client_id)
  UNION ALL SELECT 'project', CAST(c.id AS VARCHAR), 'assignee_id', c.assignee_id FROM project c WHERE c.assignee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_user p WHERE p.id = c.assignee_id)
  UNION ALL SELECT 'message', CAST(c.id AS VARCHAR), 'sender_id', c.sender_id FROM message c WHERE c.sender_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_user p WHERE p.id = c.sender_id)
  UNION ALL SELECT 'quote', CAST(c.id AS VARCHAR), 'project_id', c.project_id FROM quote c WHERE c.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project p WHERE p.id = c.project_id)
  UNION ALL SELECT 'document', CAST(c.id AS VARCHAR), 'project_id', c.project_id FROM document c WHERE c.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project p WHERE p.id = c.project_id)
  UNION ALL SELECT 'message', CAST(c.id AS VARCHAR), 'project_id', c.project_id FROM message c WHERE c.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project p WHERE p.id = c.project_id)
  UNION ALL SELECT 'invoice', CAST(c.id AS VARCHAR), 'file_id', c.file_id FROM invoice c WHERE c.file_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM document p WHERE p.id = c.file_id)
  UNION ALL SELECT 'quote', CAST(c.id AS VARCHAR), 'file_id', c.file_id FROM quote c WHERE c.file_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM document p WHERE p.id = c.file_id)
  UNION ALL SELECT 'message', CAST(c.id AS VARCHAR), 'file_attachment_id', c.file_attachment_id FROM message c WHERE c.file_attachment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM document p WHERE p.id = c.file_attachment_id)
) AS o(table_name, record_key, column_name, value)
