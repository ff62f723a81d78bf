-- Outcome of every invitation, with a link lifetime of 24 hours.
WITH calls AS (
  SELECT DISTINCT request_id, received_at, email,
         CASE WHEN coalesce(email, '') = '' THEN 'missing_email'
              WHEN coalesce(account_type, '') = '' THEN 'missing_account_type'
              WHEN coalesce(first_name, '') = '' THEN 'missing_first_name'
              WHEN coalesce(last_name, '') = '' THEN 'missing_last_name' END AS reason
  FROM account_request WHERE path = '/auth/invite'
)
SELECT request_id, reason, CASE WHEN reason IS NULL THEN email END AS user_email,
       CASE WHEN reason IS NULL THEN 'signup' END AS purpose,
       CASE WHEN reason IS NULL THEN received_at + INTERVAL 24 HOUR END AS expires_at
FROM calls
