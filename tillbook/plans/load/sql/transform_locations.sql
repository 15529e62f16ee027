-- uses: judged_locations
WITH incoming AS (SELECT * FROM judged_locations WHERE reason IS NULL)
SELECT source_name, source_location_id, coalesce(s.location_id, '') AS stored_location_id,
       if(s.location_id IS NULL, 'inserted', 'updated') AS action,
       i.name, i.address_line_1, i.city, i.state, i.postal_code, i.country, i.timezone
FROM incoming i LEFT JOIN pos_locations s USING (source_name, source_location_id)
UNION ALL
SELECT source_name, source_location_id, location_id, 'kept', name, address_line_1, city, state, postal_code, country,
       timezone
FROM pos_locations ANTI JOIN incoming USING (source_name, source_location_id)
