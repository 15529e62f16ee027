-- Every line with an item id in the export files.
-- uses: feed_documents
SELECT source_name, arrived_at, file_id, position,
       CASE source_name WHEN 'doordash' THEN line ->> '$.item_id'
                        WHEN 'square' THEN line ->> '$.catalog_object_id'
                        ELSE line ->> '$.item.guid' END AS item_id,
       coalesce(if(source_name = 'doordash', line ->> '$.name',
                   coalesce(nullif(line ->> '$.displayName', ''), line ->> '$.item.name')), '') AS raw_name,
       coalesce(if(source_name = 'doordash', line ->> '$.category', line ->> '$.itemGroup.name'), '') AS raw_category
FROM (SELECT source_name, arrived_at, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
      FROM (SELECT *, CASE source_name WHEN 'doordash' THEN json_extract(doc, '$.orders[*].order_items[*]')
                                       WHEN 'square' THEN json_extract(doc, '$.orders[*].line_items[*]')
                                       WHEN 'toast' THEN json_extract(doc, '$.orders[*].checks[*].selections[*]') END
                                           AS lines
            FROM feed_documents))
WHERE item_id <> ''
