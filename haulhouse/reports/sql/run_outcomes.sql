SELECT run_id, min(load_date) AS load_date, timezone('UTC', min(started_utc)) AS started_utc,
       timezone('UTC', max(ended_utc)) AS ended_utc, count(*) AS logged_steps,
       count(*) FILTER (status IN ('Failed', 'DQFailed')) AS failed_steps,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
       CASE WHEN failed_steps > 0 THEN 'Failed'
            WHEN bool_and(status IS NOT DISTINCT FROM 'Succeeded') THEN 'Succeeded' ELSE 'Unknown' END AS outcome
FROM (SELECT DISTINCT * FROM run_log) GROUP BY run_id
