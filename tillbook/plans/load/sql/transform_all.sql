-- uses: locations_after_load as pos_locations, judged_orders, judged_lines
WITH verdicts AS (
    SELECT 'locations' AS step, source_name, reason IS NULL AS accepted, 1 AS size FROM judged_locations
    UNION ALL
    SELECT 'orders', source_name, reason IS NULL, 1 FROM judged_orders WHERE is_latest
    UNION ALL
    SELECT 'order_items', source_name, reason IS NULL AND bad_lines IS NULL, coalesce(lines, 0)
    FROM judged_orders
    LEFT JOIN (SELECT raw_id, max(reason) AS bad_lines, count(*) AS lines FROM judged_lines GROUP BY raw_id)
        USING (raw_id)
    WHERE is_latest
    UNION ALL
    SELECT 'metadata', source_name,
           reason IS NULL OR reason NOT IN ('unknown_source', 'malformed') AND EXISTS (
               FROM pos_orders s WHERE s.source_name = o.source_name AND s.source_order_id = o.source_order_id), 1
    FROM judged_orders o WHERE is_latest
)
SELECT step, source_name, count(*) AS documents, sum(if(accepted, size, 0))::BIGINT AS loaded,
       count(*) FILTER (NOT accepted) AS errors
FROM verdicts
GROUP BY step, source_name
