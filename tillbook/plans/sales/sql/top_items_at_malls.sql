-- uses: sold_lines
SELECT location_name,
       row_number() OVER (PARTITION BY location_name ORDER BY sum(quantity) DESC, item_name)::INTEGER AS item_rank,
       item_name, sum(quantity)::BIGINT AS units, sum(total_price)::BIGINT AS revenue
FROM sold_lines
WHERE item_name <> '' AND location_name ILIKE '%mall%'
GROUP BY location_name, item_name
QUALIFY item_rank <= 10
