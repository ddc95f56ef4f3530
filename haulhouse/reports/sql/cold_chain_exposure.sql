-- uses: silver_shipments
SELECT p.shipment_id, s.shipment_id IS NOT NULL AS in_silver, s.carrier_id, lane_id, customer_revenue_eur,
       count(temp_c) AS readings, count(*) FILTER (temp_c > 8) AS excursions,
       count(*) FILTER (temp_c > 10) AS critical_excursions, max(temp_c) AS max_temp,
       timezone('UTC', min(ts) FILTER (temp_c > 8)) AS first_excursion_ts
FROM raw_pings p LEFT JOIN silver_shipments s ON s.shipment_id = p.shipment_id
WHERE p.shipment_id IS NOT NULL
GROUP BY ALL HAVING excursions > 0
