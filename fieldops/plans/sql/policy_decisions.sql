-- Policy verdict for every distinct signed-in call.
WITH RECURSIVE req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM api_request)
  WHERE rn = 1
),
edges AS (
  SELECT DISTINCT lower(v0) AS member, lower(v1) AS role,
         CASE WHEN v2 IS NULL OR v2 = '' THEN '*' ELSE v2 END AS domain
  FROM access_rule
  WHERE ptype = 'g' AND v0 IS NOT NULL AND v0 <> '' AND v1 IS NOT NULL AND v1 <> ''
), walk(subject, role, domain, depth) AS (
  SELECT DISTINCT member, member, domain, 0 FROM edges
  UNION
  SELECT w.subject, e.role, w.domain, w.depth + 1
  FROM walk w JOIN edges e ON e.member = w.role AND e.domain = w.domain
  WHERE w.depth < 10
), closure AS (
  SELECT subject, role, domain, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL
),
pol AS (
  SELECT DISTINCT lower(v0) AS role, v2 AS obj, v3 AS act,
         '^\Q' || regexp_replace(replace(CASE WHEN ends_with(v2, '/*') THEN left(v2, length(v2) - 2) ELSE v2 END,
                                          '\E', '\E\\E\Q'),
                                  ':[^/]+', '\\E[^/]+\\Q', 'g')
         || '\E' || CASE WHEN ends_with(v2, '/*') THEN '/.*' ELSE '' END || '$' AS regex
  FROM access_rule WHERE ptype = 'p' AND v1 = '*'
),
calls AS (SELECT request_id, lower(subject_email) AS subject, path AS object, lower(method) AS action
           FROM req WHERE subject_email IS NOT NULL)
SELECT c.request_id, c.subject, c.object, c.action,
       EXISTS (
    SELECT 1 FROM (SELECT role FROM closure WHERE domain = '*' AND subject = c.subject
                   UNION SELECT c.subject) h
    JOIN pol p ON p.role = h.role
    WHERE (p.obj = '*' OR regexp_matches(c.object, p.regex))
      AND (p.act = '*' OR p.act = c.action)) AS allowed
FROM calls c
