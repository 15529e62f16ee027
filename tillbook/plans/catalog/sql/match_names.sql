-- The catalog entries that have a name to match by.
SELECT source_name, item_id, lower(trim(item_catalog.name, ' ')) AS name
FROM item_catalog
WHERE item_id <> '_comment' AND trim(item_catalog.name, ' ') <> ''
