-- Rows per table.
SELECT 'lookup_value' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM lookup_value
UNION ALL SELECT 'client' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM client
UNION ALL SELECT 'app_user' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM app_user
UNION ALL SELECT 'access_rule' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM access_rule
UNION ALL SELECT 'project' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM project
UNION ALL SELECT 'document' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM document
UNION ALL SELECT 'invoice' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM invoice
UNION ALL SELECT 'quote' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM quote
UNION ALL SELECT 'message' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM message
UNION ALL SELECT 'onboarding_form' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM onboarding_form
UNION ALL SELECT 'magic_link' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM magic_link
UNION ALL SELECT 'api_request' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM api_request
UNION ALL SELECT 'user_recovery_params' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM user_recovery_params
UNION ALL SELECT 'user_key' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM user_key
UNION ALL SELECT 'client_password' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM client_password
UNION ALL SELECT 'account_request' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM account_request
