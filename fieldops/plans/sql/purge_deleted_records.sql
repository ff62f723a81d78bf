-- Soft-deleted records that no remaining record refers to; each table comes after those that refer to it.
WITH
message_purged AS (SELECT id FROM message WHERE is_deleted),
invoice_purged AS (SELECT id FROM invoice WHERE is_deleted),
quote_purged AS (SELECT id FROM quote WHERE is_deleted),
document_uses AS (
    SELECT file_id AS id, 'invoice' AS child FROM invoice WHERE id NOT IN (SELECT id FROM invoice_purged)
    UNION SELECT file_id AS id, 'quote' AS child FROM quote WHERE id NOT IN (SELECT id FROM quote_purged)
    UNION SELECT file_attachment_id AS id, 'message' AS child FROM message WHERE id NOT IN (SELECT id FROM message_purged)
),
document_purged AS (SELECT id FROM document WHERE is_deleted AND id NOT IN (SELECT id FROM document_uses WHERE id IS NOT NULL)),
project_uses AS (
    SELECT project_id AS id, 'quote' AS child FROM quote WHERE id NOT IN (SELECT id FROM quote_purged)
    UNION SELECT project_id AS id, 'document' AS child FROM document WHERE id NOT IN (SELECT id FROM document_purged)
    UNION SELECT project_id AS id, 'message' AS child FROM message WHERE id NOT IN (SELECT id FROM message_purged)
),
project_purged AS (SELECT id FROM project WHERE is_deleted AND id NOT IN (SELECT id FROM project_uses WHERE id IS NOT NULL)),
app_user_uses AS (
    SELECT assignee_id AS id, 'project' AS child FROM project WHERE id NOT IN (SELECT id FROM project_purged)
    UNION SELECT sender_id AS id, 'message' AS child FROM message WHERE id NOT IN (SELECT id FROM message_purged)
),
app_user_purged AS (SELECT id FROM app_user WHERE is_deleted AND id NOT IN (SELECT id FROM app_user_uses WHERE id IS NOT NULL)),
client_uses AS (
    SELECT client_id AS id, 'project' AS child FROM project WHERE id NOT IN (SELECT id FROM project_purged)
    UNION SELECT client_id AS id, 'invoice' AS child FROM invoice WHERE id NOT IN (SELECT id FROM invoice_purged)
    UNION SELECT client_id AS id, 'quote' AS child FROM quote WHERE id NOT IN (SELECT id FROM quote_purged)
    UNION SELECT client_id AS id, 'document' AS child FROM document WHERE id NOT IN (SELECT id FROM document_purged)
    UNION SELECT client_id AS id, 'app_user' AS child FROM app_user WHERE id NOT IN (SELECT id FROM app_user_purged)
),
client_purged AS (SELECT id FROM client WHERE is_deleted AND id NOT IN (SELECT id FROM client_uses WHERE id IS NOT NULL))
SELECT 'message' AS table_name, id AS record_id, id IN (SELECT id FROM message_purged) AS purged, CAST([] AS VARCHAR[]) AS blocked_by FROM message WHERE is_deleted
UNION ALL SELECT 'invoice' AS table_name, id AS record_id, id IN (SELECT id FROM invoice_purged) AS purged, CAST([] AS VARCHAR[]) AS blocked_by FROM invoice WHERE is_deleted
UNION ALL SELECT 'quote' AS table_name, id AS record_id, id IN (SELECT id FROM quote_purged) AS purged, CAST([] AS VARCHAR[]) AS blocked_by FROM quote WHERE is_deleted
UNION ALL SELECT 'document' AS table_name, id AS record_id, id IN (SELECT id FROM document_purged) AS purged, coalesce((SELECT list(DISTINCT child ORDER BY child) FROM document_uses u WHERE u.id = document.id), []) AS blocked_by FROM document WHERE is_deleted
UNION ALL SELECT 'project' AS table_name, id AS record_id, id IN (SELECT id FROM project_purged) AS purged, coalesce((SELECT list(DISTINCT child ORDER BY child) FROM project_uses u WHERE u.id = project.id), []) AS blocked_by FROM project WHERE is_deleted
UNION ALL SELECT 'app_user' AS table_name, id AS record_id, id IN (SELECT id FROM app_user_purged) AS purged, coalesce((SELECT list(DISTINCT child ORDER BY child) FROM app_user_uses u WHERE u.id = app_user.id), []) AS blocked_by FROM app_user WHERE is_deleted
UNION ALL SELECT 'client' AS table_name, id AS record_id, id IN (SELECT id FROM client_purged) AS purged, coalesce((SELECT list(DISTINCT child ORDER BY child) FROM client_uses u WHERE u.id = client.id), []) AS blocked_by FROM client WHERE is_deleted
