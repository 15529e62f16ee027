-- uses: name_cleanings
WITH exported AS (
    SELECT object_no, coalesce(item_data.name, '') AS raw_name, item_data.category_id,
           unnest(item_data.variations) AS variation, generate_subscripts(item_data.variations, 1) AS position
    FROM square_catalog WHERE type = 'ITEM'
), variations AS (
    SELECT *, variation.item_variation_data.name AS size, regexp_extract(size, '(\d+)[\s\pZ]*piece', 1) AS pieces
    FROM exported
    WHERE variation.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY variation.id ORDER BY object_no DESC, position DESC) = 1
), categories AS (
    SELECT id AS category_id, arg_max(coalesce(category_data.name, ''), object_no) AS label
    FROM square_catalog WHERE type = 'CATEGORY' GROUP BY id
)
SELECT variation.id AS variation_id,
       clean_name || CASE WHEN size = 'Double' AND regexp_matches(clean_name, 'Burger|Espresso') THEN ' Double'
                          WHEN pieces <> '' THEN ' ' || pieces || 'pc'
                          WHEN size = 'Large' AND clean_name LIKE '%Fries%' THEN ' Large' ELSE '' END AS item_name,
       coalesce(label, '') AS raw_category, coalesce(variation.item_variation_data.price_money.amount, 0) AS price
FROM variations JOIN name_cleanings USING (raw_name) LEFT JOIN categories USING (category_id)
