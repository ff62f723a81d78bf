-- Outcome of every message as a send request.
WITH m AS (
  SELECT id, project_id, content, sender_id,
         list_sort(list_distinct(list_filter(
           list_transform(coalesce(mention_emails, []::VARCHAR[]), lambda e: lower(trim(e))),
           lambda e: e IS NOT NULL AND e <> ''))) AS mentions
  FROM message
), emails AS (SELECT DISTINCT lower(email) AS e FROM app_user),
exploded AS (SELECT id, unnest(mentions) AS e FROM m),
unknown AS (SELECT DISTINCT id FROM exploded WHERE e NOT IN (SELECT e FROM emails)),
roles AS (
  SELECT lower(v0) AS email_lc, arg_min(v1, id) AS role FROM access_rule
  WHERE ptype = 'g' AND v2 IN ('*', '') AND v0 IS NOT NULL GROUP BY 1
), r AS (
  SELECT m.*, ro.role,
         CASE WHEN m.project_id IS NULL OR m.project_id NOT IN (SELECT id FROM project) THEN 'unknown_project'
              WHEN m.content IS NULL OR m.content = '' THEN 'missing_content'
              WHEN m.id IN (SELECT id FROM unknown) THEN 'unknown_mention' END AS reason
  FROM m LEFT JOIN app_user u ON u.id = m.sender_id LEFT JOIN roles ro ON ro.email_lc = lower(u.email)
)
SELECT id AS message_id, reason,
       CASE WHEN reason IS NULL THEN coalesce(role, '') END AS sender_role,
       CASE WHEN reason IS NULL THEN len(mentions) > 0 END AS has_mentions,
       CASE WHEN reason IS NULL THEN CAST(len(mentions) AS INTEGER) END AS mention_count
FROM r
