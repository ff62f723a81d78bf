-- User id, salt and KDF parameters per email with a recovery phrase.
SELECT r.email, u.user_id, to_base64(r.salt) AS salt, to_base64(encode(r.kdf_params)) AS kdf_params
FROM (SELECT lower(user_email) AS email, salt, kdf_params FROM user_recovery_params
      QUALIFY row_number() OVER (PARTITION BY lower(user_email) ORDER BY updated_at DESC, user_email DESC) = 1) r
JOIN (SELECT lower(email) AS email, min(id) AS user_id FROM app_user GROUP BY ALL) u ON u.email = r.email
