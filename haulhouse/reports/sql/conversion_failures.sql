WITH cells AS (
    SELECT 'raw_shipments' AS table_name, column_name, cell FROM raw_shipments UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (pickup_ts, delivery_ts, weight_kg, linehaul_cost_eur, fuel_surcharge_pct,
                                 customer_revenue_eur, on_time_flag))
    UNION ALL SELECT 'raw_carriers', column_name, cell FROM raw_carriers UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (fleet_size, safety_rating, contracted_rate_per_km_eur))
    UNION ALL SELECT 'raw_lanes', column_name, cell FROM raw_lanes UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (distance_km, std_transit_hours))
    UNION ALL SELECT 'raw_fuel', column_name, cell FROM raw_fuel UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (purchase_date, litres, price_per_litre_eur))
), tested AS (
    SELECT *, coalesce(trim(cell, ' '), '') = '' AS blank,
           CASE WHEN column_name IN ('pickup_ts', 'delivery_ts') THEN try_cast(trim(cell) AS TIMESTAMP) IS NOT NULL
                WHEN column_name = 'purchase_date' THEN try_cast(cell AS DATE) IS NOT NULL
                WHEN column_name = 'on_time_flag' THEN try_cast(trim(cell) AS BOOLEAN) IS NOT NULL
                WHEN column_name IN ('weight_kg', 'fleet_size', 'distance_km', 'litres')
                     THEN try_cast(cell AS INT) IS NOT NULL
                ELSE try_cast(cell AS DOUBLE) IS NOT NULL END AS readable
    FROM cells
), declared(table_name, column_name) AS (
    SELECT 'raw_shipments', unnest(['pickup_ts', 'delivery_ts', 'weight_kg', 'linehaul_cost_eur', 'fuel_surcharge_pct',
                                    'customer_revenue_eur', 'on_time_flag'])
    UNION ALL SELECT 'raw_carriers', unnest(['fleet_size', 'safety_rating', 'contracted_rate_per_km_eur'])
    UNION ALL SELECT 'raw_lanes', unnest(['distance_km', 'std_transit_hours'])
    UNION ALL SELECT 'raw_fuel', unnest(['purchase_date', 'litres', 'price_per_litre_eur'])
)
SELECT table_name, column_name, count(*) FILTER (readable) AS converted, count(*) FILTER (blank) AS missing,
       count(*) FILTER (NOT readable AND NOT blank) AS unreadable
FROM declared LEFT JOIN tested USING (table_name, column_name) GROUP BY ALL
