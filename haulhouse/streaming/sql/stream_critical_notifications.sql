-- uses: stream_alerts
SELECT truck_id, shipment_id, ts, detail FROM stream_alerts WHERE severity = 'critical'
