-- uses: dated_facts
SELECT year, month_num, month, (row_number() OVER (ORDER BY year, month_num))::INT AS sort_order,
       count(*) AS shipments, sum(revenue)::DOUBLE AS total_revenue, sum(earned)::DOUBLE AS margin,
       sum(earned) / nullif(sum(revenue), 0) AS margin_pct, sum(cost) / nullif(sum(distance_km), 0) AS cost_per_km,
       avg(on_time) AS otd_pct
FROM dated_facts GROUP BY year, month_num, month
