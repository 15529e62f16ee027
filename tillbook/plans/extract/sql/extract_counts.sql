-- uses: feed_documents, feed_elements
SELECT s.source_name, f.*, e.*
FROM (VALUES ('doordash'), ('square'), ('toast'), ('total')) s(source_name),
     LATERAL (SELECT count(*) AS file_count, count(*) FILTER (doc IS NULL) AS unreadable_files
              FROM feed_documents d WHERE known_source AND s.source_name IN (d.source_name, 'total')) f,
     LATERAL (SELECT count(source_entity_id) FILTER (entity_type = 'location') AS location_count,
                     count(source_entity_id) FILTER (entity_type = 'order') AS order_count,
                     count(source_entity_id) FILTER (entity_type = 'payment') AS payment_count,
                     count(*) FILTER (source_entity_id IS NULL) AS dropped_count
              FROM feed_elements x WHERE s.source_name IN (x.source_name, 'total')) e
