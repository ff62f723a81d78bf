-- Users after soft-deleting the targets of successful delete-user calls.
WITH firsts AS (
  SELECT lower(body.email) AS e, min(received_at) AS t FROM api_request
  WHERE path = '/delete-user' AND status_code = 200 AND body.email IS NOT NULL GROUP BY 1
)
SELECT u.id,
       CASE WHEN f.t IS NOT NULL AND NOT u.is_deleted THEN true ELSE u.is_deleted END AS is_deleted,
       CASE WHEN f.t IS NOT NULL AND NOT u.is_deleted THEN f.t ELSE u.deleted_at END AS deleted_at
FROM app_user u LEFT JOIN firsts f ON f.e = lower(u.email)
