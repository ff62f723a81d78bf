-- How many links, calls, role grants and messages carry each user's email, ignoring case.
SELECT u.id,
       (SELECT count(*) FROM magic_link l WHERE lower(l.user_email) = lower(u.email)) AS links,
       (SELECT count(*) FROM api_request r WHERE lower(r.subject_email) = lower(u.email)) AS calls,
       (SELECT count(*) FROM access_rule a WHERE a.ptype = 'g' AND lower(a.v0) = lower(u.email)) AS roles,
       (SELECT count(DISTINCT m.id) FROM message m, unnest(m.mention_emails) AS e(email)
        WHERE lower(trim(e.email)) = lower(u.email)) AS mentions
FROM app_user u
