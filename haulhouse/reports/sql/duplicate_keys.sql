WITH records(table_name, key_value, fields) AS (
    SELECT 'raw_shipments', shipment_id, [*COLUMNS(* EXCLUDE (landing_date))] FROM raw_shipments
    UNION ALL SELECT 'raw_carriers', carrier_id, [*COLUMNS(* EXCLUDE (landing_date))] FROM raw_carriers
    UNION ALL SELECT 'raw_lanes', lane_id, [*COLUMNS(* EXCLUDE (landing_date))] FROM raw_lanes
    UNION ALL SELECT 'raw_fuel', purchase_id, [*COLUMNS(*)] FROM raw_fuel
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT fields) AS versions
FROM records GROUP BY ALL HAVING count(*) > 1
