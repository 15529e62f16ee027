-- uses: build_item_catalog
SELECT source_name, item_id, coalesce(c.name, g.item_name, '') AS item_name,
       coalesce(c.category, g.category, 'Unknown') AS category,
       CASE WHEN g.item_id IS NULL THEN 'curated' WHEN c.item_id IS NULL THEN 'generated' ELSE 'both' END AS origin
FROM (FROM item_catalog WHERE item_id <> '_comment') c FULL JOIN build_item_catalog g USING (source_name, item_id)
