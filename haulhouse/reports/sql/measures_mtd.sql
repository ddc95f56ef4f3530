-- uses: dated_facts, gold_dim_date
SELECT origin_city, d.date,
       count(*) AS shipments, sum(revenue)::DOUBLE AS total_revenue, sum(earned)::DOUBLE AS margin,
       sum(earned) / nullif(sum(revenue), 0) AS margin_pct, sum(cost) / nullif(sum(distance_km), 0) AS cost_per_km,
       avg(on_time) AS otd_pct
FROM gold_dim_date d JOIN dated_facts f ON f.year = d.year AND f.month_num = d.month_num AND f.date <= d.date
GROUP BY origin_city, d.date
