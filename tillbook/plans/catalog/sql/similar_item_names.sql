-- uses: match_names, name_distances
SELECT DISTINCT a.source_name AS source_a, name_a, b.source_name AS source_b, name_b, distance
FROM name_distances JOIN match_names a ON a.name = name_a JOIN match_names b ON b.name = name_b
WHERE a.source_name < b.source_name
