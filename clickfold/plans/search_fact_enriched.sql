-- uses: search_fact
-- Search fact with device and coordinates, kept when either context is missing.
SELECT f.*, d.device_name, d.agent_name, d.operating_system_name, g.latitude, g.longitude
FROM search_fact f
LEFT JOIN device_context d ON d.root_id = f.root_id_search
LEFT JOIN geo_context g ON g.root_id = f.root_id_search
