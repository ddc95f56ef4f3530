-- uses: star_facts
WITH nodes AS (
    SELECT (3 - bit_count(grouping(origin_city, service_type, carrier_name)))::INT AS depth,
           origin_city, service_type, carrier_name, count(*) AS shipments, sum(earned) AS amount
    FROM star_facts GROUP BY ROLLUP (origin_city, service_type, carrier_name) HAVING count(*) > 0
)
SELECT * EXCLUDE (amount), amount::DOUBLE AS margin,
       CASE WHEN depth > 0 THEN amount / nullif(sum(amount) OVER siblings, 0) END AS share_of_parent
FROM nodes
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, origin_city, NULL), if(depth > 2, service_type, NULL))
