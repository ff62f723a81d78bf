-- Users that are not soft-deleted.
SELECT id, email, first_name, last_name FROM app_user WHERE NOT is_deleted ORDER BY first_name, id
