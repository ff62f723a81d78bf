-- Staff each chat viewer may mention.
WITH viewers AS (
  SELECT DISTINCT lower(subject_email) AS viewer FROM api_request
  WHERE path = '/get-mention-users' AND subject_email IS NOT NULL
), direct AS (
  SELECT DISTINCT lower(v0) AS email_lc, v1 AS role FROM access_rule
  WHERE ptype = 'g' AND v2 IN ('*', '') AND v0 IS NOT NULL
), staff AS (
  SELECT DISTINCT lower(u.email) AS email_lc, u.email, u.first_name, u.last_name, r.v1 AS role, u.is_active
  FROM app_user u JOIN access_rule r
    ON r.ptype = 'g' AND r.v1 IN ('employee_admin', 'employee_account_manager') AND lower(r.v0) = lower(u.email)
), client_viewers AS (
  SELECT viewer FROM viewers WHERE viewer IN (SELECT email_lc FROM direct WHERE role IN ('client_admin', 'client_technician'))
), staff_viewers AS (
  SELECT viewer FROM viewers
  WHERE viewer IN (SELECT email_lc FROM direct WHERE role IN ('employee_admin', 'employee_account_manager'))
    AND viewer NOT IN (SELECT viewer FROM client_viewers)
), managed AS (
  SELECT DISTINCT lower(v0) AS email_lc, v2 AS client_id FROM access_rule
  WHERE ptype = 'g' AND v1 = 'account_manager_client' AND v0 IS NOT NULL AND v0 <> '' AND v2 IS NOT NULL AND v2 <> ''
)
SELECT v.viewer, s.email, s.first_name, s.last_name, s.role
FROM client_viewers v JOIN staff s ON s.role = 'employee_admin'
UNION
SELECT v.viewer, s.email, s.first_name, s.last_name, s.role
FROM client_viewers v
JOIN app_user u ON lower(u.email) = v.viewer AND u.client_id IS NOT NULL
JOIN managed m ON m.client_id = u.client_id
JOIN staff s ON s.email_lc = m.email_lc AND s.role = 'employee_account_manager'
UNION
SELECT v.viewer, s.email, s.first_name, s.last_name, s.role
FROM staff_viewers v JOIN staff s ON s.is_active
