-- Sign-up and login emails of the link table.
SELECT uuid AS link_uuid, send_to AS recipient,
       CASE purpose WHEN 'signup' THEN 'Create Your Account' ELSE 'Sign In To Your Account' END AS subject,
       'http://localhost:3000' || CASE purpose WHEN 'signup' THEN '/set-recovery-phrase?token=' ELSE '/auth/login?token=' END || token AS link
FROM magic_link
WHERE send_to IS NOT NULL AND send_to <> '' AND token IS NOT NULL AND token <> ''
  AND purpose IN ('signup', 'login')
