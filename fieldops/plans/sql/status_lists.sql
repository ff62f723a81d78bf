-- Status rows of every category.
SELECT category, id, value, color FROM lookup_value WHERE source_table = 'status'
ORDER BY category, value, id
