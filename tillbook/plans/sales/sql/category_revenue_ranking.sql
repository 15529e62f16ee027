-- uses: sold_lines
SELECT category, sum(quantity)::BIGINT AS units, sum(total_price)::BIGINT AS revenue,
       rank() OVER (ORDER BY sum(total_price) DESC)::INTEGER AS revenue_rank
FROM sold_lines
GROUP BY category
