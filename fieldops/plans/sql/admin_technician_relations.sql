-- Distinct lower-cased (client admin, technician) pairs.
SELECT DISTINCT lower(v0) AS client_admin, lower(v2) AS technician
FROM access_rule
WHERE ptype = 'g' AND v1 = 'client_admin_technician'
  AND v0 IS NOT NULL AND v0 <> '' AND v2 IS NOT NULL AND v2 <> ''
ORDER BY 1, 2
