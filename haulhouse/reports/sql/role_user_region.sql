-- uses: star_facts, gold_dim_lanes
SELECT upn, count(DISTINCT l.lane_id) AS visible_lanes, count(f.lane_id) AS shipments,
       sum(revenue)::DOUBLE AS total_revenue, sum(earned)::DOUBLE AS margin,
       sum(earned) / nullif(sum(revenue), 0) AS margin_pct, sum(cost) / nullif(sum(f.distance_km), 0) AS cost_per_km,
       avg(on_time) AS otd_pct
FROM (SELECT DISTINCT lower(upn) AS upn, origin_city FROM user_regions WHERE upn IS NOT NULL)
LEFT JOIN gold_dim_lanes l USING (origin_city)
LEFT JOIN star_facts f ON f.lane_id = l.lane_id
GROUP BY upn
