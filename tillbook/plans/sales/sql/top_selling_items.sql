-- uses: sold_lines
SELECT row_number() OVER (ORDER BY sum(quantity) DESC, item_name)::INTEGER AS item_rank, item_name,
       sum(quantity)::BIGINT AS units, sum(total_price)::BIGINT AS revenue
FROM sold_lines
WHERE item_name <> ''
GROUP BY item_name
QUALIFY item_rank <= 10
