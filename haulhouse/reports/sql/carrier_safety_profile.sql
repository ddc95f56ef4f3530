-- uses: gold_dim_carriers, carrier_measures
SELECT carrier_id, safety_rating, count(DISTINCT truck_id) AS trucks, count(received_at) AS pings,
       count(*) FILTER (event_type = 'harsh_brake') AS harsh_brakes,
       count(*) FILTER (event_type = 'route_deviation') AS route_deviations,
       1000 * harsh_brakes / nullif(pings, 0) AS harsh_per_1000, coalesce(m.shipments, 0) AS shipments, otd_pct
FROM gold_dim_carriers LEFT JOIN raw_pings USING (carrier_id) LEFT JOIN carrier_measures m USING (carrier_id)
GROUP BY carrier_id, safety_rating, m.shipments, otd_pct
