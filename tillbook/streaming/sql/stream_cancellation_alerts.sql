WITH placed AS (
    SELECT location_id, account_id, total_amount, status IN ('cancelled', 'voided', 'deleted') AS lost,
           to_timestamp((floor(epoch(o.created_at) / 10800) - unnest([0, 1])) * 10800) AS window_start
    FROM pos_orders o JOIN pos_locations USING (location_id)
)
SELECT location_id, window_start, account_id, count(*) AS order_count, count(*) FILTER (lost) AS lost_orders,
       sum(if(lost, total_amount, 0))::BIGINT AS lost_amount
FROM placed
GROUP BY location_id, window_start, account_id
HAVING lost_orders >= 2 AND lost_orders * 4 >= order_count
