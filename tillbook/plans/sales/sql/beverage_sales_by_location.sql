-- uses: sold_lines
SELECT location_name, sum(if(beverage, quantity, 0))::BIGINT AS beverage_units,
       sum(if(beverage, total_price, 0))::BIGINT AS beverage_revenue,
       beverage_revenue / nullif(sum(total_price), 0) AS beverage_share
FROM (SELECT *, regexp_matches(category, '(?i)drink|beverage|coffee|beer|wine|cocktail') AS beverage FROM sold_lines)
WHERE location_name IS NOT NULL
GROUP BY location_name
