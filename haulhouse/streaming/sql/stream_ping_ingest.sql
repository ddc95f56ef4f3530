SELECT message_id, doc ->> 'truck_id' AS truck_id, doc ->> 'carrier_id' AS carrier_id,
       doc ->> 'shipment_id' AS shipment_id, try_strptime(doc ->> 'ts', '%Y-%m-%dT%H:%M:%SZ') AS ts,
       try_cast((doc -> 'lat')::TEXT AS DOUBLE) AS lat, try_cast((doc -> 'lon')::TEXT AS DOUBLE) AS lon,
       try_cast((doc -> 'speed_kph')::TEXT AS DOUBLE) AS speed_kph,
       try_cast((doc -> 'temp_c')::TEXT AS DOUBLE) AS temp_c,
       try_cast((doc -> 'fuel_pct')::TEXT AS DOUBLE) AS fuel_pct,
       doc ->> 'event_type' AS event_type, timezone('UTC', received_at) AS received_at
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM ping_messages)
WHERE json_type(doc) = 'OBJECT'
