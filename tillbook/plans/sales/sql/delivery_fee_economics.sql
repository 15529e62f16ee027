-- uses: site_orders, orders_with_metadata
WITH deliveries AS (
    SELECT location_name, date_trunc('month', utc_time)::DATE AS month_start, s.subtotal,
           [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v AS BIGINT) END
            FOR v IN json_extract(doc, ['$.delivery_fee', '$.service_fee', '$.commission', '$.merchant_payout'])]
                AS fees
    FROM site_orders s JOIN orders_with_metadata USING (order_id)
    WHERE s.source_name = 'doordash'
)
SELECT location_name, month_start, count(*) AS order_count,
       coalesce(sum(fees[1]), 0)::BIGINT AS delivery_fee, coalesce(sum(fees[2]), 0)::BIGINT AS service_fee,
       coalesce(sum(fees[3]), 0)::BIGINT AS commission, coalesce(sum(fees[4]), 0)::BIGINT AS merchant_payout,
       commission / nullif(sum(subtotal) FILTER (fees[3] IS NOT NULL), 0) AS commission_rate
FROM deliveries
GROUP BY location_name, month_start
