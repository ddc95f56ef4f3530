SELECT truck_id, avg(speed_kph) AS avg_speed, count(*) FILTER (event_type = 'harsh_brake') AS harsh_brakes,
       rank() OVER (ORDER BY harsh_brakes DESC) AS sort_rank
FROM raw_pings
WHERE ts > (SELECT max(received_at) - INTERVAL 1 HOUR FROM raw_pings)
GROUP BY truck_id
