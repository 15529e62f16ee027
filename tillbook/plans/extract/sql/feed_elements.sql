-- Every element of every entity array. The id is null where the element has none.
-- uses: feed_documents
SELECT source_name, entity_type, nullif(json_extract_string(element, id_path), '') AS source_entity_id,
       arrived_at, file_id, element_no::INTEGER AS element_no, element::VARCHAR AS data
FROM (SELECT source_name, entity_type, id_path, arrived_at, file_id,
             unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no
      FROM (SELECT *, json_extract(json_extract(doc, array_path), '$[*]') AS elements
            FROM feed_documents
            JOIN (VALUES ('doordash', '$.stores', 'location', '$.store_id'),
                         ('doordash', '$.orders', 'order', '$.external_delivery_id'),
                         ('square', '$.locations', 'location', '$.id'),
                         ('square', '$.orders', 'order', '$.id'),
                         ('square', '$.payments', 'payment', '$.id'),
                         ('toast', '$.locations', 'location', '$.guid'),
                         ('toast', '$.orders', 'order', '$.guid'))
                 arrays(source_name, array_path, entity_type, id_path) USING (source_name)))
