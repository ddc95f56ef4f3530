-- uses: star_facts, gold_dim_lanes
WITH margins AS (
    SELECT l.origin_city, coalesce(sum(earned), 0) AS own
    FROM gold_dim_lanes l LEFT JOIN star_facts USING (lane_id) GROUP BY lane_id, l.origin_city
), compared AS (
    SELECT *, 2 * own * count(*) OVER () < sum(own) OVER () AS below_network,
           2 * own * count(*) OVER (PARTITION BY origin_city) < sum(own) OVER (PARTITION BY origin_city) AS below_origin
    FROM margins
)
SELECT 'network' AS scope, NULL::TEXT AS origin_city, count(*) AS lanes, avg(own) AS avg_lane_margin,
       count(*) FILTER (below_network) AS lanes_below
FROM compared
UNION ALL
SELECT 'origin', origin_city, count(*), avg(own), count(*) FILTER (below_origin) FROM compared GROUP BY origin_city
