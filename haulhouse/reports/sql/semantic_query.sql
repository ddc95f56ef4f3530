-- uses: dated_facts, gold_dim_date
SELECT home_country, q.year, q.quarter,
       count(*) AS shipments, sum(revenue)::DOUBLE AS total_revenue, sum(earned)::DOUBLE AS margin,
       sum(earned) / nullif(sum(revenue), 0) AS margin_pct, sum(cost) / nullif(sum(distance_km), 0) AS cost_per_km,
       avg(on_time) AS otd_pct
FROM (SELECT DISTINCT year, quarter FROM gold_dim_date) q JOIN dated_facts f ON f.year = q.year AND f.quarter <= q.quarter
WHERE origin_city IN (SELECT origin_city FROM user_regions WHERE lower(upn) = 'manager001@freight.example')
GROUP BY home_country, q.year, q.quarter
