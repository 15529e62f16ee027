-- uses: sold_lines
WITH sides AS (
    SELECT item_name, source_name = 'doordash' AS platform, sum(quantity)::BIGINT AS units,
           sum(total_price) / units AS price
    FROM sold_lines
    WHERE item_name <> '' AND quantity > 0 AND total_price > 0 AND source_name IN ('doordash', 'square', 'toast')
    GROUP BY 1, 2
)
SELECT item_name, p.units AS platform_units, h.units AS house_units, p.price AS platform_price, h.price AS house_price,
       p.price / h.price AS price_ratio
FROM sides p JOIN sides h USING (item_name)
WHERE p.platform AND NOT h.platform
