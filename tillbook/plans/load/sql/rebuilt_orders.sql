-- The orders table when it is built from the raw table alone, with totals over each order's lines.
-- uses: rebuilt_locations as pos_locations, judged_orders, conformed_lines, order_metadata_fields
SELECT o.*, payment_type, lines, line_total, units, unknown_lines,
       len(json_keys(json_merge_patch('{}', to_json(f)))) > 2 AS has_metadata
FROM judged_orders o
JOIN order_metadata_fields f USING (source_name, source_order_id)
LEFT JOIN (SELECT source_name, source_order_id, count(*) AS lines, sum(total_price) AS line_total,
                  sum(quantity) AS units, count(*) FILTER (category = 'Unknown') AS unknown_lines
           FROM conformed_lines GROUP BY ALL) USING (source_name, source_order_id)
WHERE is_latest AND reason IS NULL
