-- Project detail per viewer of the project route, spending cap hidden from direct technicians.
WITH views AS (
  SELECT DISTINCT lower(subject_email) AS viewer, body.project_id AS project_id FROM api_request
  WHERE path = '/get-project' AND subject_email IS NOT NULL AND body.project_id IS NOT NULL
), detail AS (
  SELECT p.id AS project_id, st.value AS status_value, u.first_name || ' ' || u.last_name AS assignee_name, p.nte
  FROM project p
  JOIN lookup_value pr ON pr.id = p.priority_id AND pr.source_table = 'project_priority'
  JOIN lookup_value ty ON ty.id = p.type_id AND ty.source_table = 'project_type'
  JOIN lookup_value sn ON sn.id = p.state_id AND sn.source_table = 'state'
  JOIN lookup_value tr ON tr.id = p.trade_id AND tr.source_table = 'project_trade'
  JOIN lookup_value st ON st.id = p.status_id AND st.source_table = 'status'
  JOIN app_user u ON u.id = p.assignee_id
), techs AS (
  SELECT DISTINCT lower(r.v0) AS viewer FROM access_rule r
  WHERE r.ptype = 'g' AND r.v2 IN ('*', '') AND r.v1 = 'client_technician'
    AND lower(r.v0) IN (SELECT lower(email) FROM app_user)
)
SELECT v.viewer, v.project_id, d.status_value, d.assignee_name,
       CASE WHEN v.viewer IN (SELECT viewer FROM techs) THEN NULL ELSE d.nte END AS nte
FROM views v JOIN detail d ON d.project_id = v.project_id
