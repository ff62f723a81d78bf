-- Projects whose scheduled-or-due date falls in March of any year.
SELECT id, client_id, business_name, status_id, scheduled_date, due_date,
       coalesce(scheduled_date, due_date) AS event_date
FROM project
WHERE month(coalesce(scheduled_date, due_date)) = 3
ORDER BY event_date, id
