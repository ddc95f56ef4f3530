-- uses: costed_versions
SELECT landing_date, count(*) AS bronze_rows, count(*) FILTER (fate = 1) AS superseded,
       count(*) FILTER (fate = 2) AS quarantined, count(*) FILTER (fate = 3) AS not_delivered,
       count(*) FILTER (fate = 4) AS no_lane, count(*) FILTER (fate = 5) AS in_fact
FROM (
    SELECT landing_date,
           CASE WHEN seniority > 1 THEN 1 WHEN quarantine_reason IS NOT NULL THEN 2
                WHEN status IS DISTINCT FROM 'Delivered' THEN 3 WHEN NOT is_fact THEN 4 ELSE 5 END AS fate
    FROM costed_versions
)
GROUP BY landing_date
