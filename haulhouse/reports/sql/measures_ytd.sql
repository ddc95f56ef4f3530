-- uses: dated_facts, gold_dim_date
SELECT carrier_id, strftime(d.date, '%Y-%m') AS year_month,
       count(*) AS shipments, sum(revenue)::DOUBLE AS total_revenue, sum(earned)::DOUBLE AS margin,
       sum(earned) / nullif(sum(revenue), 0) AS margin_pct, sum(cost) / nullif(sum(distance_km), 0) AS cost_per_km,
       avg(on_time) AS otd_pct
FROM gold_dim_date d JOIN dated_facts f ON f.year = d.year AND f.date <= d.date
WHERE d.date = last_day(d.date)
GROUP BY carrier_id, d.date
