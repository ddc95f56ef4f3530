-- uses: dated_facts
WITH halves AS (
    SELECT year, unnest(['total_revenue', 'margin_pct', 'otd_pct', 'cost_per_km']) AS kpi,
           unnest([sum(revenue)::DOUBLE, sum(earned) / nullif(sum(revenue), 0), avg(on_time),
                   sum(cost) / nullif(sum(distance_km), 0)]) AS figure
    FROM dated_facts WHERE month_num <= 6 GROUP BY year
)
SELECT kpi, max(figure) FILTER (year = 2026) AS current_value, max(figure) FILTER (year = 2025) AS prior_value,
       (coalesce(current_value, 0) - prior_value) / nullif(prior_value, 0) AS yoy
FROM (VALUES ('total_revenue'), ('margin_pct'), ('otd_pct'), ('cost_per_km')) tiles(kpi) LEFT JOIN halves USING (kpi)
GROUP BY kpi
