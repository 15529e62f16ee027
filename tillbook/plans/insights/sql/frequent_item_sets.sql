-- Grows each frequent set, basket by basket, by one later item at a time.
-- uses: sold_lines
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, item_name FROM sold_lines WHERE item_name <> ''
), baskets AS (
    SELECT order_id, count(*) OVER () AS total FROM (SELECT DISTINCT order_id FROM contents)
), grown(order_id, total, item_names) AS (
    SELECT order_id, total, []::VARCHAR[] FROM baskets
    UNION ALL
    SELECT order_id, total, list_append(item_names, item_name)
    FROM grown JOIN contents USING (order_id)
    WHERE item_name > coalesce(item_names[-1], '')
    QUALIFY count(*) OVER (PARTITION BY item_names, item_name) >= greatest(5, total / 500)
)
SELECT item_names, len(item_names)::INTEGER AS set_size, count(*) AS basket_count, count(*) / total AS support
FROM grown
WHERE len(item_names) > 1
GROUP BY item_names, total
