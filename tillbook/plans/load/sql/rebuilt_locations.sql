-- The locations table when it is built from the raw table alone.
-- uses: judged_locations
SELECT source_name, source_location_id, name, raw_id AS location_id, 0 AS updated_at
FROM judged_locations
WHERE reason IS NULL
