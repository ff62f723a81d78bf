-- Direct client_admin holders with their client's company.
SELECT u.id, u.email, c.company_name
FROM app_user u JOIN client c ON c.id = u.client_id
WHERE EXISTS (SELECT 1 FROM access_rule r
              WHERE r.ptype = 'g' AND r.v2 IN ('*', '') AND r.v1 = 'client_admin'
                AND lower(r.v0) = lower(u.email))
ORDER BY c.company_name, u.id
