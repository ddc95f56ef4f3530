-- uses: stream_alerts
SELECT carrier_id, window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS alerts
FROM (
    SELECT carrier_id, date_trunc('minute', ts) - to_minutes(unnest(range(10))) AS window_start
    FROM stream_alerts WHERE ts IS NOT NULL
)
GROUP BY ALL HAVING count(*) > 5
