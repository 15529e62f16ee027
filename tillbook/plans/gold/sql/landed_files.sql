-- The raw table when it is built from the export files alone.
-- uses: extract_all_sources
SELECT *, row_number() OVER (ORDER BY created_at, file_id, element_no, entity_type) AS raw_id FROM extract_all_sources
