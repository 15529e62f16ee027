-- uses: orders_with_metadata
SELECT *, if(payment_type = '', NULL, rank() OVER (PARTITION BY payment_type = '' ORDER BY order_count DESC))::INTEGER
        AS popularity_rank
FROM (SELECT coalesce(doc ->> '$.payment_type', '') AS payment_type, count(*) AS order_count,
    sum(total_amount)::BIGINT AS revenue
      FROM orders_with_metadata WHERE status = 'completed' GROUP BY 1)
