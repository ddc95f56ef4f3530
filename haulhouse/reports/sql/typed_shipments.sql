SELECT shipment_id, lane_id, carrier_id, service_type, pickup AS pickup_ts, delivery AS delivery_ts,
       CASE WHEN regexp_full_match(weight_kg, ' *[+-]?\d+ *') THEN try_cast(weight_kg AS INT) END AS weight_kg,
       try_cast(linehaul_cost_eur AS DOUBLE) AS linehaul_cost_eur,
       try_cast(fuel_surcharge_pct AS DOUBLE) AS fuel_surcharge_pct,
       try_cast(customer_revenue_eur AS DOUBLE) AS customer_revenue_eur,
       try_cast(trim(on_time_flag) AS BOOLEAN) AS on_time_flag, status,
       (floor(epoch(delivery)) - floor(epoch(pickup))) / 3600 AS transit_hours, landing_date
FROM (
    SELECT *, try_cast(trim(pickup_ts) AS TIMESTAMP) AS pickup, try_cast(trim(delivery_ts) AS TIMESTAMP) AS delivery
    FROM raw_shipments
)
