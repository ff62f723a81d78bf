-- Live projects per assignee: total, open and overdue at the newest project's creation time.
WITH ref_day AS (SELECT CAST(timezone('UTC', max(created_at)) AS DATE) AS d FROM project),
flagged AS (
  SELECT p.assignee_id, p.due_date,
         EXISTS (SELECT 1 FROM lookup_value s WHERE s.id = p.status_id AND s.source_table = 'status'
                 AND s.value IN ('Open', 'In Progress')) AS is_open
  FROM project p WHERE NOT p.is_deleted
), totals AS (
  SELECT assignee_id, count(*) AS projects, count_if(is_open) AS open_projects,
         count_if(is_open AND due_date < (SELECT d FROM ref_day)) AS overdue_projects
  FROM flagged GROUP BY assignee_id
)
SELECT t.assignee_id, concat_ws(' ', u.first_name, u.last_name) AS assignee_name,
       CAST(t.projects AS BIGINT) AS projects, CAST(t.open_projects AS BIGINT) AS open_projects,
       CAST(t.overdue_projects AS BIGINT) AS overdue_projects
FROM totals t LEFT JOIN app_user u ON u.id = t.assignee_id
