-- Every use of a category label on a raw order or in the menu export.
-- uses: raw_order_lines
SELECT source_name,
       coalesce(if(source_name = 'doordash', line ->> '$.category', line ->> '$.itemGroup.name'), '') AS raw_category
FROM raw_order_lines WHERE source_name <> 'square'
UNION ALL
SELECT 'square', coalesce(category_data.name, '') FROM square_catalog WHERE type = 'CATEGORY'
