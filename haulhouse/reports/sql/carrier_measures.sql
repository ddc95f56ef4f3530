-- uses: star_facts
SELECT carrier_id, count(*) AS shipments, sum(revenue)::DOUBLE AS total_revenue, sum(cost)::DOUBLE AS total_cost,
       sum(earned)::DOUBLE AS margin, sum(earned) / nullif(sum(revenue), 0) AS margin_pct,
       sum(distance_km)::BIGINT AS total_km, sum(cost) / nullif(sum(distance_km), 0) AS cost_per_km,
       sum(earned) / nullif(sum(distance_km), 0) AS margin_per_km, avg(on_time) AS otd_pct,
       count(*) FILTER (on_time_flag) / count(*) AS otd_flag_pct, avg(transit_hours) AS avg_transit_hours,
       1000 * sum(revenue) / nullif(sum(weight_kg), 0) AS revenue_per_tonne
FROM star_facts GROUP BY carrier_id
