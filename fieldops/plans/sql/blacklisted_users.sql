-- Emails of blacklisted users.
SELECT email FROM app_user WHERE is_blacklisted
