-- uses: stream_alerts
SELECT carrier_id, time_bucket(INTERVAL 5 MINUTES, ts) AS bin_start, count(*) AS alerts
FROM stream_alerts WHERE ts IS NOT NULL GROUP BY ALL
