-- Every quote with its file's URL and type.
SELECT q.id, q.number, q.amount, q.project_id, q.client_id, q.status_id, q.file_id,
       q.created_at, d.file_url, d.document_type
FROM quote q LEFT JOIN document d ON d.id = q.file_id
