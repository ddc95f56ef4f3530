-- uses: star_facts
WITH members AS (
    SELECT unnest(['carrier_name', 'origin_city', 'dest_city', 'service_type']) AS dimension,
           unnest([carrier_name, origin_city, dest_city, service_type]) AS member, *
    FROM star_facts
)
SELECT dimension, member, unnest(['margin_pct', 'otd_pct', 'cost_per_km']) AS metric,
       unnest([sum(earned) / nullif(sum(revenue), 0), avg(on_time), sum(cost) / nullif(sum(distance_km), 0)])
           AS metric_value
FROM members GROUP BY dimension, member
