-- uses: star_facts
WITH totals AS (
    SELECT lane_id, origin_city, dest_city, count(*) AS shipments, sum(margin)::DOUBLE AS margin_eur,
           (sum(margin) * 100000000)::HUGEINT / nullif((sum(revenue) * 100000000)::HUGEINT, 0) AS margin_pct,
           avg(cost_per_km) AS avg_cost_per_km
    FROM star_facts GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY margin_pct DESC NULLS LAST) AS margin_rank,
       ntile(10) OVER (ORDER BY margin_pct DESC NULLS LAST, lane_id) AS margin_decile,
       (margin_decile = 10)::INT AS reprice_flag
FROM totals
