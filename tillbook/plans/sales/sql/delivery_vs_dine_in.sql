-- uses: completed_orders
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (SELECT fulfillment_method, count(order_id) AS order_count, coalesce(sum(total_amount), 0)::BIGINT AS revenue,
             coalesce(sum(tip_amount), 0)::BIGINT AS tip_amount
      FROM (VALUES ('DELIVERY'), ('DINE_IN')) methods(fulfillment_method)
      LEFT JOIN completed_orders USING (fulfillment_method)
      GROUP BY ALL)
