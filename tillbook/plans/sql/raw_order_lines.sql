-- Every line of every version of an order, still as JSON, in document order.
-- uses: raw_documents
SELECT raw_id, source_name, source_entity_id, landed_at, position, line,
       nullif(CASE source_name WHEN 'doordash' THEN line ->> '$.item_id'
                               WHEN 'square' THEN line ->> '$.catalog_object_id'
                               ELSE line ->> '$.item.guid' END, '') AS item_id
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
      FROM (SELECT *, CASE source_name WHEN 'doordash' THEN json_extract(doc, '$.order_items[*]')
                                       WHEN 'square' THEN json_extract(doc, '$.line_items[*]')
                                       WHEN 'toast' THEN json_extract(doc, '$.checks[*].selections[*]') END AS lines
            FROM raw_documents
            WHERE entity_type = 'order'))
