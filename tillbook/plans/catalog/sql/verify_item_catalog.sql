-- uses: described_items, sold_item_mentions
WITH ids AS (
    SELECT source_name, item_id, category AS catalog_category, c.item_id IS NOT NULL AS curated,
           s.item_id IS NOT NULL AS sold
    FROM (FROM item_catalog WHERE item_id <> '_comment' AND source_name IN ('doordash', 'square', 'toast')) c
    FULL JOIN (SELECT DISTINCT source_name, item_id FROM sold_item_mentions) s USING (source_name, item_id)
)
SELECT source_name, item_id,
       CASE WHEN NOT curated THEN 'missing_in_catalog'
            WHEN NOT sold AND source_name = 'square' THEN 'not_in_orders'
            WHEN NOT sold OR d.category IS NULL THEN 'not_in_source'
            WHEN catalog_category NOT IN ('', d.category) THEN 'category_mismatch' END AS finding,
       d.category AS source_category, catalog_category
FROM ids LEFT JOIN described_items d USING (source_name, item_id)
WHERE finding IS NOT NULL
