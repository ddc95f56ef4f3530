-- uses: costed_versions
SELECT shipment_id, strftime(pickup_ts, '%Y%m%d')::INT AS date_key, lane_id, carrier_id, service_type, pickup_ts,
       delivery_ts, transit_hours, weight_kg, distance_km, cost::DOUBLE AS total_cost_eur, customer_revenue_eur,
       margin::DOUBLE AS margin_eur, cost_per_km AS cost_per_km_eur, on_time_flag
FROM costed_versions WHERE seniority = 1 AND is_fact
