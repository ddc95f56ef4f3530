SELECT carrier_id, count(*) AS excursions, max(temp_c) AS max_temp, rank() OVER (ORDER BY count(*) DESC) AS sort_rank
FROM raw_pings
WHERE temp_c > 8 AND ts > (SELECT max(received_at) - INTERVAL 15 MINUTES FROM raw_pings)
GROUP BY carrier_id
