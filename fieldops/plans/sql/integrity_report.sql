-- Union of row, duplicate and orphan findings.
WITH rv AS (
SELECT DISTINCT * FROM (
  SELECT 'lookup_value', CAST(id AS VARCHAR), 'created_at', 'not_null' FROM lookup_value WHERE created_at IS NULL
  UNION ALL SELECT 'lookup_value', CAST(id AS VARCHAR), 'id', 'not_null' FROM lookup_value WHERE id IS NULL
  UNION ALL SELECT 'lookup_value', CAST(id AS VARCHAR), 'source_table', 'not_null' FROM lookup_value WHERE source_table IS NULL
  UNION ALL SELECT 'lookup_value', CAST(id AS VARCHAR), 'updated_at', 'not_null' FROM lookup_value WHERE updated_at IS NULL
  UNION ALL SELECT 'lookup_value', CAST(id AS VARCHAR), 'value', 'not_null' FROM lookup_value WHERE value IS NULL
  UNION ALL SELECT 'lookup_value', CAST(id AS VARCHAR), 'id', 'uuid' FROM lookup_value WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'accounting_email', 'not_null' FROM client WHERE accounting_email IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'accounting_phone_number', 'not_null' FROM client WHERE accounting_phone_number IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'address_line_1', 'not_null' FROM client WHERE address_line_1 IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'city', 'not_null' FROM client WHERE city IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'company_name', 'not_null' FROM client WHERE company_name IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'created_at', 'not_null' FROM client WHERE created_at IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'general_onboarding_email', 'not_null' FROM client WHERE general_onboarding_email IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'id', 'not_null' FROM client WHERE id IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'is_deleted', 'not_null' FROM client WHERE is_deleted IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'pay_terms', 'not_null' FROM client WHERE pay_terms IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'phone_number_main_line', 'not_null' FROM client WHERE phone_number_main_line IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'poc_first_name', 'not_null' FROM client WHERE poc_first_name IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'poc_last_name', 'not_null' FROM client WHERE poc_last_name IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'special_notes', 'not_null' FROM client WHERE special_notes IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'state_id', 'not_null' FROM client WHERE state_id IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'status_id', 'not_null' FROM client WHERE status_id IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'trip_rate', 'not_null' FROM client WHERE trip_rate IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'type_id', 'not_null' FROM client WHERE type_id IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'updated_at', 'not_null' FROM client WHERE updated_at IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'updates', 'not_null' FROM client WHERE updates IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'zip_code', 'not_null' FROM client WHERE zip_code IS NULL
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'company_name', 'length' FROM client WHERE length(company_name) > 255
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'poc_first_name', 'length' FROM client WHERE length(poc_first_name) > 255
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'poc_last_name', 'length' FROM client WHERE length(poc_last_name) > 255
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'address_line_1', 'length' FROM client WHERE length(address_line_1) > 255
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'address_line_2', 'length' FROM client WHERE length(address_line_2) > 255
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'city', 'length' FROM client WHERE length(city) > 255
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'zip_code', 'length' FROM client WHERE length(zip_code) > 255
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'phone_number_main_line', 'length' FROM client WHERE length(phone_number_main_line) > 255
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'accounting_phone_number', 'length' FROM client WHERE length(accounting_phone_number) > 255
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'id', 'uuid' FROM client WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'type_id', 'uuid' FROM client WHERE type_id IS NOT NULL AND NOT regexp_full_match(type_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'status_id', 'uuid' FROM client WHERE status_id IS NOT NULL AND NOT regexp_full_match(status_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'client', CAST(id AS VARCHAR), 'state_id', 'uuid' FROM client WHERE state_id IS NOT NULL AND NOT regexp_full_match(state_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'created_at', 'not_null' FROM app_user WHERE created_at IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'email', 'not_null' FROM app_user WHERE email IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'first_name', 'not_null' FROM app_user WHERE first_name IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'has_set_recovery_phrase', 'not_null' FROM app_user WHERE has_set_recovery_phrase IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'id', 'not_null' FROM app_user WHERE id IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'is_active', 'not_null' FROM app_user WHERE is_active IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'is_blacklisted', 'not_null' FROM app_user WHERE is_blacklisted IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'is_client', 'not_null' FROM app_user WHERE is_client IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'is_deleted', 'not_null' FROM app_user WHERE is_deleted IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'last_name', 'not_null' FROM app_user WHERE last_name IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'onboarding_done', 'not_null' FROM app_user WHERE onboarding_done IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'updated_at', 'not_null' FROM app_user WHERE updated_at IS NULL
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'first_name', 'length' FROM app_user WHERE length(first_name) > 255
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'last_name', 'length' FROM app_user WHERE length(last_name) > 255
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'hex_color', 'hex_color' FROM app_user WHERE hex_color IS NOT NULL AND NOT regexp_full_match(hex_color, '#[0-9a-fA-F]{6}')
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'id', 'uuid' FROM app_user WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'app_user', CAST(id AS VARCHAR), 'client_id', 'uuid' FROM app_user WHERE client_id IS NOT NULL AND NOT regexp_full_match(client_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'address', 'not_null' FROM project WHERE address IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'address_line1', 'not_null' FROM project WHERE address_line1 IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'assignee_id', 'not_null' FROM project WHERE assignee_id IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'business_name', 'not_null' FROM project WHERE business_name IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'city', 'not_null' FROM project WHERE city IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'client_id', 'not_null' FROM project WHERE client_id IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'created_at', 'not_null' FROM project WHERE created_at IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'date_received', 'not_null' FROM project WHERE date_received IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'due_date', 'not_null' FROM project WHERE due_date IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'id', 'not_null' FROM project WHERE id IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'is_deleted', 'not_null' FROM project WHERE is_deleted IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'material_parts_needed', 'not_null' FROM project WHERE material_parts_needed IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'nte', 'not_null' FROM project WHERE nte IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'planned_resolution', 'not_null' FROM project WHERE planned_resolution IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'priority_id', 'not_null' FROM project WHERE priority_id IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'scope_of_work', 'not_null' FROM project WHERE scope_of_work IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'special_notes', 'not_null' FROM project WHERE special_notes IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'state_id', 'not_null' FROM project WHERE state_id IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'status_id', 'not_null' FROM project WHERE status_id IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'trade_id', 'not_null' FROM project WHERE trade_id IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'type_id', 'not_null' FROM project WHERE type_id IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'updated_at', 'not_null' FROM project WHERE updated_at IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'visit_notes', 'not_null' FROM project WHERE visit_notes IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'zip_code', 'not_null' FROM project WHERE zip_code IS NULL
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'address', 'length' FROM project WHERE length(address) > 255
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'address_line1', 'length' FROM project WHERE length(address_line1) > 255
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'address_line2', 'length' FROM project WHERE length(address_line2) > 255
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'city', 'length' FROM project WHERE length(city) > 255
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'business_name', 'length' FROM project WHERE length(business_name) > 255
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'zip_code', 'length' FROM project WHERE length(zip_code) > 20
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'id', 'uuid' FROM project WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'client_id', 'uuid' FROM project WHERE client_id IS NOT NULL AND NOT regexp_full_match(client_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'priority_id', 'uuid' FROM project WHERE priority_id IS NOT NULL AND NOT regexp_full_match(priority_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'type_id', 'uuid' FROM project WHERE type_id IS NOT NULL AND NOT regexp_full_match(type_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'state_id', 'uuid' FROM project WHERE state_id IS NOT NULL AND NOT regexp_full_match(state_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'trade_id', 'uuid' FROM project WHERE trade_id IS NOT NULL AND NOT regexp_full_match(trade_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'status_id', 'uuid' FROM project WHERE status_id IS NOT NULL AND NOT regexp_full_match(status_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'project', CAST(id AS VARCHAR), 'assignee_id', 'uuid' FROM project WHERE assignee_id IS NOT NULL AND NOT regexp_full_match(assignee_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'created_at', 'not_null' FROM document WHERE created_at IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'document_type', 'not_null' FROM document WHERE document_type IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'file_extension', 'not_null' FROM document WHERE file_extension IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'file_name', 'not_null' FROM document WHERE file_name IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'file_size', 'not_null' FROM document WHERE file_size IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'file_url', 'not_null' FROM document WHERE file_url IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'id', 'not_null' FROM document WHERE id IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'is_deleted', 'not_null' FROM document WHERE is_deleted IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'purpose', 'not_null' FROM document WHERE purpose IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'updated_at', 'not_null' FROM document WHERE updated_at IS NULL
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'file_name', 'length' FROM document WHERE length(file_name) > 255
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'document_type', 'length' FROM document WHERE length(document_type) > 255
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'file_extension', 'length' FROM document WHERE length(file_extension) > 50
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'purpose', 'length' FROM document WHERE length(purpose) > 100
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'id', 'uuid' FROM document WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'project_id', 'uuid' FROM document WHERE project_id IS NOT NULL AND NOT regexp_full_match(project_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'document', CAST(id AS VARCHAR), 'client_id', 'uuid' FROM document WHERE client_id IS NOT NULL AND NOT regexp_full_match(client_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'amount', 'not_null' FROM invoice WHERE amount IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'client_id', 'not_null' FROM invoice WHERE client_id IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'created_at', 'not_null' FROM invoice WHERE created_at IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'due_date', 'not_null' FROM invoice WHERE due_date IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'file_id', 'not_null' FROM invoice WHERE file_id IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'id', 'not_null' FROM invoice WHERE id IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'is_deleted', 'not_null' FROM invoice WHERE is_deleted IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'issuance_date', 'not_null' FROM invoice WHERE issuance_date IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'number', 'not_null' FROM invoice WHERE number IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'status_id', 'not_null' FROM invoice WHERE status_id IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'updated_at', 'not_null' FROM invoice WHERE updated_at IS NULL
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'id', 'uuid' FROM invoice WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'client_id', 'uuid' FROM invoice WHERE client_id IS NOT NULL AND NOT regexp_full_match(client_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'status_id', 'uuid' FROM invoice WHERE status_id IS NOT NULL AND NOT regexp_full_match(status_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'invoice', CAST(id AS VARCHAR), 'file_id', 'uuid' FROM invoice WHERE file_id IS NOT NULL AND NOT regexp_full_match(file_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'amount', 'not_null' FROM quote WHERE amount IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'client_id', 'not_null' FROM quote WHERE client_id IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'created_at', 'not_null' FROM quote WHERE created_at IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'file_id', 'not_null' FROM quote WHERE file_id IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'id', 'not_null' FROM quote WHERE id IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'is_deleted', 'not_null' FROM quote WHERE is_deleted IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'number', 'not_null' FROM quote WHERE number IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'project_id', 'not_null' FROM quote WHERE project_id IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'status_id', 'not_null' FROM quote WHERE status_id IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'updated_at', 'not_null' FROM quote WHERE updated_at IS NULL
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'id', 'uuid' FROM quote WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'project_id', 'uuid' FROM quote WHERE project_id IS NOT NULL AND NOT regexp_full_match(project_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'client_id', 'uuid' FROM quote WHERE client_id IS NOT NULL AND NOT regexp_full_match(client_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'status_id', 'uuid' FROM quote WHERE status_id IS NOT NULL AND NOT regexp_full_match(status_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'quote', CAST(id AS VARCHAR), 'file_id', 'uuid' FROM quote WHERE file_id IS NOT NULL AND NOT regexp_full_match(file_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'content', 'not_null' FROM message WHERE content IS NULL
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'created_at', 'not_null' FROM message WHERE created_at IS NULL
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'has_mentions', 'not_null' FROM message WHERE has_mentions IS NULL
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'id', 'not_null' FROM message WHERE id IS NULL
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'is_deleted', 'not_null' FROM message WHERE is_deleted IS NULL
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'project_id', 'not_null' FROM message WHERE project_id IS NULL
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'sender_id', 'not_null' FROM message WHERE sender_id IS NULL
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'sender_role', 'not_null' FROM message WHERE sender_role IS NULL
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'updated_at', 'not_null' FROM message WHERE updated_at IS NULL
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'id', 'uuid' FROM message WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'sender_id', 'uuid' FROM message WHERE sender_id IS NOT NULL AND NOT regexp_full_match(sender_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'project_id', 'uuid' FROM message WHERE project_id IS NOT NULL AND NOT regexp_full_match(project_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'message', CAST(id AS VARCHAR), 'file_attachment_id', 'uuid' FROM message WHERE file_attachment_id IS NOT NULL AND NOT regexp_full_match(file_attachment_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'consumed', 'not_null' FROM magic_link WHERE consumed IS NULL
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'expires_at', 'not_null' FROM magic_link WHERE expires_at IS NULL
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'is_sent', 'not_null' FROM magic_link WHERE is_sent IS NULL
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'purpose', 'not_null' FROM magic_link WHERE purpose IS NULL
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'send_to', 'not_null' FROM magic_link WHERE send_to IS NULL
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'token', 'not_null' FROM magic_link WHERE token IS NULL
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'user_email', 'not_null' FROM magic_link WHERE user_email IS NULL
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'uuid', 'not_null' FROM magic_link WHERE uuid IS NULL
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'purpose', 'length' FROM magic_link WHERE length(purpose) > 32
  UNION ALL SELECT 'magic_link', CAST(uuid AS VARCHAR), 'uuid', 'uuid' FROM magic_link WHERE uuid IS NOT NULL AND NOT regexp_full_match(uuid, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
) AS v(table_name, record_key, column_name, rule)
), dk AS (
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
), ok AS (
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
)
SELECT DISTINCT * FROM (
  SELECT 'row' AS "check", table_name, rule AS detail, record_key FROM rv
  UNION ALL SELECT 'duplicate', table_name, rule, key_value FROM dk
  UNION ALL SELECT 'orphan', table_name, column_name, record_key FROM ok
)
