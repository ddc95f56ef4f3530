-- uses: stream_alerts
SELECT carrier_id, time_bucket(INTERVAL 5 MINUTES, ts) AS bin_start, count(*) AS alerts
FROM stream_alerts
WHERE ts > (SELECT timezone('UTC', max(received_at)) - INTERVAL 1 HOUR FROM raw_pings)
GROUP BY ALL
