-- uses: typed_shipments
-- Every bronze row with its verdict. Among any subset of an id's rows, the least seniority survives.
SELECT *,
       CASE WHEN weight_kg <= 0 THEN 'invalid_weight'
            WHEN carrier_id IS NOT NULL
                 AND carrier_id NOT IN (SELECT carrier_id FROM raw_carriers WHERE carrier_id IS NOT NULL)
                 THEN 'unknown_carrier' END AS quarantine_reason,
       row_number() OVER (
           PARTITION BY shipment_id
           ORDER BY landing_date DESC, lane_id DESC NULLS LAST, carrier_id DESC NULLS LAST,
                    service_type DESC NULLS LAST, pickup_ts DESC NULLS LAST, delivery_ts DESC NULLS LAST,
                    weight_kg DESC NULLS LAST, linehaul_cost_eur DESC NULLS LAST, fuel_surcharge_pct DESC NULLS LAST,
                    customer_revenue_eur DESC NULLS LAST, on_time_flag DESC NULLS LAST, status DESC NULLS LAST
       ) AS seniority
FROM typed_shipments
