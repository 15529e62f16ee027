-- The keys of the locations table once the raw locations are in it.
-- uses: transform_locations
SELECT source_name, source_location_id, stored_location_id AS location_id, 0 AS updated_at FROM transform_locations
