-- uses: silver_dim_carriers
SELECT * EXCLUDE (landing_date)
FROM silver_dim_carriers
WHERE carrier_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY carrier_id
    ORDER BY landing_date DESC, carrier_name DESC NULLS LAST, home_country DESC NULLS LAST, fleet_size DESC NULLS LAST,
             safety_rating DESC NULLS LAST, contracted_rate_per_km_eur DESC NULLS LAST
)
