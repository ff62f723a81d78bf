-- Waits of clients in project chat with the staff reply that ended them.
WITH turns AS (
  SELECT m.id, m.project_id, m.created_at, u.is_client, u.client_id,
         count(*) FILTER (NOT u.is_client) OVER (
           PARTITION BY m.project_id ORDER BY m.created_at, m.id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS replies
  FROM message m JOIN app_user u ON u.id = m.sender_id
  WHERE NOT m.is_deleted
), waits AS (
  SELECT *, count(*) OVER (PARTITION BY project_id, replies) AS client_messages,
         row_number() OVER (PARTITION BY project_id, replies ORDER BY created_at, id) AS place
  FROM turns WHERE is_client
)
SELECT w.id AS message_id, w.project_id, w.client_id, w.created_at AS asked_at, w.client_messages,
       r.id AS reply_id, r.created_at AS replied_at,
       CAST(floor((epoch_us(r.created_at) - epoch_us(w.created_at)) / 1000000) AS BIGINT) AS wait_seconds
FROM waits w
LEFT JOIN turns r ON r.project_id = w.project_id AND NOT r.is_client AND r.replies = w.replies + 1
WHERE w.place = 1
