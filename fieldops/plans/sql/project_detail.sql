-- Projects whose lookups and assignee resolve, with labels and the assignee's name.
SELECT p.id, p.client_id, c.company_name AS client_company_name, p.business_name,
       p.date_received, p.due_date, p.nte,
       pr.value AS priority_value, pr.color AS priority_color, ty.value AS type_value,
       sn.value AS state_name, tr.value AS trade_value, st.value AS status_value,
       st.color AS status_color, p.assignee_id, u.first_name || ' ' || u.last_name AS assignee_name
FROM project p
JOIN lookup_value pr ON pr.id = p.priority_id AND pr.source_table = 'project_priority'
JOIN lookup_value ty ON ty.id = p.type_id AND ty.source_table = 'project_type'
JOIN lookup_value sn ON sn.id = p.state_id AND sn.source_table = 'state'
JOIN lookup_value tr ON tr.id = p.trade_id AND tr.source_table = 'project_trade'
JOIN lookup_value st ON st.id = p.status_id AND st.source_table = 'status'
JOIN app_user u ON u.id = p.assignee_id
LEFT JOIN client c ON c.id = p.client_id
