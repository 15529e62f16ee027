-- uses: locations_after_load as pos_locations, judged_orders
SELECT source_name, state, count(*) AS order_count, sum(change)::BIGINT AS revenue_change,
       min(landed_at) AS oldest_landed_at
FROM (
    SELECT r.source_name, r.landed_at,
           CASE WHEN r.reason IS NOT NULL THEN 'rejected'
                WHEN count(s.order_id) = 0 THEN 'missing'
                WHEN bool_or((r.location_id, r.created_at, r.closed_at, r.status, r.fulfillment_method,
                              r.subtotal, r.tax_amount, r.tip_amount, r.total_amount) IS DISTINCT FROM
                             (s.location_id, s.created_at, s.closed_at, s.status, s.fulfillment_method,
                              s.subtotal, s.tax_amount, s.tip_amount, s.total_amount)) THEN 'stale'
                ELSE 'current' END AS state,
           sum(if(r.reason IS NULL, if(r.status = 'completed', r.total_amount, 0)
                                    - if(s.status = 'completed', s.total_amount, 0), 0)) AS change
    FROM judged_orders r LEFT JOIN pos_orders s USING (source_name, source_order_id)
    WHERE r.is_latest
    GROUP BY r.source_name, r.source_order_id, r.landed_at, r.reason
)
GROUP BY ALL
