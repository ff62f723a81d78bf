-- The five finished jobs of the same trade whose scope shares most words with each open job's.
WITH job AS (
  SELECT p.id, p.trade_id, p.created_at, p.planned_resolution, p.material_parts_needed, s.value AS status,
         list_distinct(regexp_extract_all(lower(p.scope_of_work), '[\p{L}\p{N}]+')) AS words
  FROM project p JOIN lookup_value s ON s.id = p.status_id AND s.source_table = 'status'
  WHERE NOT p.is_deleted
), pair AS (
  SELECT o.id AS project_id, f.id AS past_project_id, f.created_at, f.planned_resolution, f.material_parts_needed,
         len(list_intersect(o.words, f.words)) AS common, len(o.words) + len(f.words) AS total
  FROM job o JOIN job f ON f.trade_id = o.trade_id
  WHERE o.status IN ('Open', 'In Progress') AND f.status = 'Completed'
), ranked AS (
  SELECT *, common / (total - common) AS similarity,
         CAST(row_number() OVER (PARTITION BY project_id
           ORDER BY common / (total - common) DESC, created_at DESC, past_project_id) AS INTEGER) AS rank
  FROM pair WHERE common > 0
)
SELECT project_id, rank, past_project_id, similarity, planned_resolution, material_parts_needed
FROM ranked WHERE rank <= 5
