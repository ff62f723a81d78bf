-- Non-status lookup rows.
SELECT source_table, id, value, color FROM lookup_value WHERE source_table <> 'status'
ORDER BY source_table, value, id
