-- Profiles of users who called a profile route, with their first direct role.
WITH asked AS (
  SELECT DISTINCT lower(subject_email) AS email FROM api_request
  WHERE path IN ('/auth/me', '/get-profile-details') AND subject_email IS NOT NULL
), roles AS (
  SELECT lower(v0) AS email, arg_min(v1, id) AS role
  FROM access_rule WHERE ptype = 'g' AND v2 IN ('*', '') AND v0 IS NOT NULL
  GROUP BY lower(v0)
)
SELECT a.email, u.id, u.first_name, u.last_name, u.hex_color, u.client_id,
       u.has_set_recovery_phrase, u.onboarding_done, u.is_client, r.role
FROM asked a JOIN app_user u ON lower(u.email) = a.email
LEFT JOIN roles r ON r.email = a.email
