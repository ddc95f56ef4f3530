-- uses: silver_dim_lanes
SELECT * EXCLUDE (landing_date)
FROM silver_dim_lanes
WHERE lane_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY lane_id
    ORDER BY landing_date DESC, origin_city DESC NULLS LAST, dest_city DESC NULLS LAST, distance_km DESC NULLS LAST,
             std_transit_hours DESC NULLS LAST
)
