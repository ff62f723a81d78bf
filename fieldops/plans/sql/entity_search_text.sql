-- Search text of clients, documents, quotes, invoices and messages.
SELECT 'client' AS source_table, id AS record_id,
       concat_ws(' ', coalesce(company_name, ''), coalesce(poc_first_name, ''),
                 coalesce(poc_last_name, ''), coalesce(address_line_1, ''),
                 coalesce(address_line_2, ''), coalesce(city, ''), coalesce(zip_code, '')) AS search_text
FROM client
UNION ALL
SELECT 'document', id, concat_ws(' ', coalesce(file_name, ''), coalesce(file_extension, ''))
FROM document
UNION ALL
SELECT 'quote', id, coalesce(CAST(amount AS VARCHAR), '') FROM quote
UNION ALL
SELECT 'invoice', id, concat_ws(' ', coalesce(CAST(amount AS VARCHAR), ''),
                                coalesce(CAST(issuance_date AS VARCHAR), ''))
FROM invoice
UNION ALL
SELECT 'message', id, coalesce(content, '') FROM message
