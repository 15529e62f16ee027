SELECT name AS location_name, count(*) AS location_count, count(DISTINCT source_name) AS source_count,
       count(DISTINCT (city, state, country)) AS variant_count, variant_count = 1 AS agrees,
       concat_ws(',', if(count(DISTINCT city) > 1, 'city', NULL), if(count(DISTINCT state) > 1, 'state', NULL),
                      if(count(DISTINCT country) > 1, 'country', NULL)) AS differing_fields
FROM pos_locations
GROUP BY name
