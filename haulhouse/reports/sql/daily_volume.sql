-- uses: star_facts, gold_dim_date
SELECT d.*, count(f.lane_id) AS shipments, sum(f.revenue)::DOUBLE AS total_revenue
FROM gold_dim_date d LEFT JOIN star_facts f ON d.date = f.pickup_ts::DATE
GROUP BY ALL
