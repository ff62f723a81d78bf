-- Active direct employee_account_manager holders.
SELECT u.id, u.email, u.first_name, u.last_name
FROM app_user u
WHERE u.is_active AND EXISTS (
  SELECT 1 FROM access_rule r
  WHERE r.ptype = 'g' AND r.v2 IN ('*', '') AND r.v1 = 'employee_account_manager'
    AND lower(r.v0) = lower(u.email))
ORDER BY u.first_name, u.id
