SELECT carrier_id, date_trunc('hour', timezone('UTC', received_at)) AS hour_start, count(*) AS pings,
       count(*) FILTER (delay BETWEEN 0 AND 60) AS prompt, count(*) FILTER (delay > 60) AS delayed,
       count(*) FILTER (delay < 0) AS clock_ahead, count(*) FILTER (ts IS NULL) AS undated,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (floor(epoch(received_at)) - floor(epoch(ts)))::BIGINT AS delay FROM raw_pings)
GROUP BY ALL
