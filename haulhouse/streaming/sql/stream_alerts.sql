SELECT truck_id, carrier_id, shipment_id, timezone('UTC', ts) AS ts, 'reefer_temp_excursion' AS alert_type,
       concat('temp=', temp_c, 'C') AS detail, if(temp_c > 10, 'critical', 'warning') AS severity
FROM raw_pings WHERE temp_c > 8
UNION ALL
SELECT truck_id, carrier_id, shipment_id, timezone('UTC', ts), event_type, concat('speed=', speed_kph, 'kph'), 'warning'
FROM raw_pings WHERE (temp_c > 8) IS NOT TRUE AND event_type IN ('harsh_brake', 'route_deviation')
