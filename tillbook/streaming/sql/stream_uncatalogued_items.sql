-- uses: raw_order_lines
SELECT source_name, item_id, count(DISTINCT source_entity_id) AS order_count,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM raw_order_lines ANTI JOIN item_catalog USING (source_name, item_id)
WHERE item_id IS NOT NULL
GROUP BY source_name, item_id
