-- uses: costed_versions, gold_dim_lanes, gold_dim_carriers
SELECT f.*, origin_city, dest_city, std_transit_hours, carrier_name, home_country, contracted_rate_per_km_eur,
       strftime(pickup_ts, '%Y-%m') AS year_month,
       if(revenue IS NULL AND cost IS NULL, NULL, coalesce(revenue, 0) - coalesce(cost, 0)) AS earned,
       coalesce(round(transit_hours * 3600)::BIGINT <= (coalesce(std_transit_hours, 0)::DECIMAL(24, 8) + 6) * 3600,
                false)::INT AS on_time
FROM costed_versions f JOIN gold_dim_lanes USING (lane_id) LEFT JOIN gold_dim_carriers USING (carrier_id)
WHERE seniority = 1 AND is_fact
