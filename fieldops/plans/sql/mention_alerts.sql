-- One row per message that is not deleted and mentioned email that some user has.
SELECT DISTINCT m.id AS message_id, m.project_id, lower(trim(e.email)) AS recipient, m.content
FROM message m, unnest(m.mention_emails) AS e(email)
WHERE NOT m.is_deleted AND lower(trim(e.email)) IN (SELECT lower(email) FROM app_user)
  AND trim(e.email) <> ''
