-- uses: dated_facts
SELECT week_of_year, service_type,
       count(*) AS shipments, sum(revenue)::DOUBLE AS total_revenue, sum(earned)::DOUBLE AS margin,
       sum(earned) / nullif(sum(revenue), 0) AS margin_pct, sum(cost) / nullif(sum(distance_km), 0) AS cost_per_km,
       avg(on_time) AS otd_pct,
       avg(transit_hours) AS avg_transit_hours, 1000 * sum(revenue) / nullif(sum(weight_kg), 0) AS revenue_per_tonne
FROM dated_facts
WHERE year = 2026 AND NOT is_weekend AND home_country IN ('NL', 'DE') AND distance_km >= 200
GROUP BY week_of_year, service_type
