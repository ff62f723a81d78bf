-- Client cards with a known state and a client-category status.
SELECT c.id, c.company_name, c.address_line_1, c.city, c.zip_code, c.updates, c.special_notes,
       c.status_id, sn.value AS state_name, st.value AS status_value
FROM client c
JOIN lookup_value sn ON sn.id = c.state_id AND sn.source_table = 'state'
JOIN lookup_value st ON st.id = c.status_id AND st.source_table = 'status' AND st.category = 'client'
