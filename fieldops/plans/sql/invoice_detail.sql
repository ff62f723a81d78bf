-- Every invoice with its file's URL and type.
SELECT i.id, i.number, i.amount, i.client_id, i.status_id, i.file_id, i.issuance_date,
       i.due_date, d.file_url, d.document_type
FROM invoice i LEFT JOIN document d ON d.id = i.file_id
