WITH readings AS (
    SELECT truck_id, timezone('UTC', ts) AS at_utc, max(temp_c) AS temperature
    FROM raw_pings WHERE truck_id IS NOT NULL AND ts IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (temperature <= 8) OVER history AS cool_so_far, lead(at_utc) OVER history AS next_utc
    FROM readings WINDOW history AS (PARTITION BY truck_id ORDER BY at_utc)
)
SELECT truck_id, min(at_utc) AS start_ts, max(at_utc) AS end_ts, arg_max_null(next_utc, at_utc) AS recovered_ts,
       count(*) AS readings, max(temperature) AS max_temp, if(max_temp > 10, 'critical', 'warning') AS severity
FROM numbered WHERE temperature > 8 GROUP BY truck_id, cool_so_far
