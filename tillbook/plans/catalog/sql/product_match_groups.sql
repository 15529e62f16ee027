-- uses: match_names, name_distances
WITH RECURSIVE reached(name, other) AS (
    SELECT DISTINCT name, name FROM match_names
    UNION
    SELECT name, name_b FROM reached JOIN name_distances ON name_a = other
), members AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS carriers
    FROM match_names JOIN (SELECT name, min(other) AS product FROM reached GROUP BY name) USING (name)
)
SELECT source_name, item_id, first(name) OVER (whole_group ORDER BY carriers DESC, name) AS product_name,
       count(*) OVER whole_group AS group_size, count(DISTINCT source_name) OVER whole_group AS source_count
FROM members
WINDOW whole_group AS (PARTITION BY product)
