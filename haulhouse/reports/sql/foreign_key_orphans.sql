WITH orphans(table_name, column_name, key_value) AS (
    SELECT 'raw_shipments', 'carrier_id', carrier_id FROM raw_shipments ANTI JOIN raw_carriers USING (carrier_id)
    UNION ALL SELECT 'raw_fuel', 'carrier_id', carrier_id FROM raw_fuel ANTI JOIN raw_carriers USING (carrier_id)
    UNION ALL SELECT 'raw_pings', 'carrier_id', carrier_id FROM raw_pings ANTI JOIN raw_carriers USING (carrier_id)
    UNION ALL SELECT 'raw_shipments', 'lane_id', lane_id FROM raw_shipments ANTI JOIN raw_lanes USING (lane_id)
    UNION ALL SELECT 'raw_pings', 'shipment_id', shipment_id FROM raw_pings ANTI JOIN raw_shipments USING (shipment_id)
)
SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY ALL
