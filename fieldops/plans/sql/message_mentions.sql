-- Every message with sender email and names and its sorted, distinct mention list.
SELECT m.id AS message_id, m.project_id, m.created_at, m.content, m.sender_id,
       u.email AS sender_email, u.first_name, u.last_name,
       list_sort(list_distinct(list_filter(
         list_transform(coalesce(m.mention_emails, []::VARCHAR[]), lambda e: lower(trim(e))),
         lambda e: e IS NOT NULL AND e <> ''))) AS mentions
FROM message m LEFT JOIN app_user u ON u.id = m.sender_id
