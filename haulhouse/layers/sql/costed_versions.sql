-- uses: screened_versions, gold_dim_lanes
-- Every bronze row costed in decimals, and whether it would be a fact if it survived.
SELECT v.*, l.distance_km,
       coalesce(quarantine_reason IS NULL AND status = 'Delivered' AND l.lane_id IS NOT NULL, false) AS is_fact,
       round(linehaul_cost_eur::DECIMAL(24, 8) * (1 + fuel_surcharge_pct::DECIMAL(13, 8)), 2) AS cost,
       customer_revenue_eur::DECIMAL(24, 8) AS revenue,
       round(revenue - cost, 2) AS margin,
       sign(cost) * sign(l.distance_km)
           * ((abs(cost * 2000)::HUGEINT + abs(l.distance_km)) // nullif(2 * abs(l.distance_km::BIGINT), 0))
           / 1000 AS cost_per_km
FROM screened_versions v LEFT JOIN gold_dim_lanes l ON l.lane_id = v.lane_id
