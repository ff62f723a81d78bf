-- Assessment notes of the projects asked for through the assessment route.
SELECT p.id AS project_id, p.visit_notes, p.planned_resolution, p.material_parts_needed
FROM project p
WHERE p.id IN (SELECT body.project_id FROM api_request
               WHERE path = '/project-assessments' AND body.project_id IS NOT NULL)
