-- uses: verify_item_catalog
SELECT s.source_name, c.*, f.*,
       CASE WHEN id_errors + category_errors + missing_items = 0 THEN 'ok'
            WHEN id_errors + missing_items = 0 THEN 'category_errors' ELSE 'issues' END AS verdict
FROM (VALUES ('doordash'), ('square'), ('toast'), ('total')) s(source_name),
     LATERAL (SELECT count(*) AS catalog_items FROM item_catalog i
              WHERE item_id <> '_comment' AND i.source_name IN ('doordash', 'square', 'toast')
                AND s.source_name IN (i.source_name, 'total')) c,
     LATERAL (SELECT count(*) FILTER (finding IN ('not_in_orders', 'not_in_source')) AS id_errors,
                     count(*) FILTER (finding = 'category_mismatch') AS category_errors,
                     count(*) FILTER (finding = 'missing_in_catalog') AS missing_items
              FROM verify_item_catalog v WHERE s.source_name IN (v.source_name, 'total')) f
