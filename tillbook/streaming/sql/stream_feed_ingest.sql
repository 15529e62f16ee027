-- uses: extract_all_sources, feed_elements
SELECT source_name, entity_type, source_entity_id, file_id, element_no, occurrences, first_arrived, last_arrived, data
FROM extract_all_sources
JOIN (SELECT source_name, entity_type, source_entity_id, count(*) AS occurrences,
             min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
      FROM feed_elements GROUP BY ALL) USING (source_name, entity_type, source_entity_id)
