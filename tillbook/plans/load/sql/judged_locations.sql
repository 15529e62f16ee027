-- The latest version of every location, with the reason for which it is rejected, if any.
-- uses: raw_documents
WITH mapped AS (
    SELECT raw_id, source_name, source_entity_id AS source_location_id, known_source, doc,
           doc ->> '$.name' AS name,
           json_extract_string(doc, '$.address.' || street) AS address_line_1,
           json_extract_string(doc, '$.address.' || town) AS city,
           json_extract_string(doc, '$.address.' || region) AS state,
           json_extract_string(doc, '$.address.' || zip) AS postal_code,
           doc ->> '$.address.country' AS country,
           coalesce(doc ->> '$.timezone', '') AS timezone
    FROM raw_documents
    LEFT JOIN (VALUES ('doordash', 'street', 'city', 'state', 'zip_code'),
                      ('square', 'address_line_1', 'locality', 'administrative_district_level_1', 'postal_code'),
                      ('toast', 'line1', 'city', 'state', 'zip')) keys(source_name, street, town, region, zip)
         USING (source_name)
    WHERE entity_type = 'location' AND is_latest
)
SELECT *, CASE WHEN NOT known_source THEN 'unknown_source'
               WHEN doc IS NULL THEN 'malformed'
               WHEN name || address_line_1 || city || state || postal_code || country IS NULL THEN 'missing_required'
          END AS reason
FROM mapped
