-- uses: judged_orders
WITH readable AS (
    SELECT * FROM judged_orders WHERE coalesce(reason, '') NOT IN ('unknown_source', 'malformed')
)
SELECT source_name, 'status' AS field_name, status_code AS raw_value, status AS mapped_value,
       status IN ('completed', 'cancelled', 'voided', 'deleted') AS canonical, count(*) AS row_count
FROM readable GROUP BY ALL
UNION ALL
SELECT source_name, 'fulfillment', fulfillment_code, fulfillment_method,
       fulfillment_method IN ('DELIVERY', 'PICKUP', 'DINE_IN'), count(*)
FROM readable GROUP BY ALL
