-- uses: dated_facts, gold_dim_date
WITH periods AS (
    SELECT grain, min(date) AS period_start, max(date) AS period_end
    FROM (SELECT date, unnest(['month', 'quarter', 'year']) AS grain FROM gold_dim_date)
    GROUP BY grain, date_trunc(grain, date)
), windows(grain, period_start, time_calc, since, until) AS (
    SELECT grain, period_start, 'CURRENT', period_start, period_end FROM periods
    UNION ALL SELECT grain, period_start, 'MTD', date_trunc('month', period_end), period_end FROM periods
    UNION ALL SELECT grain, period_start, 'YTD', date_trunc('year', period_end), period_end FROM periods
    UNION ALL SELECT grain, period_start, 'PY', period_start - INTERVAL 1 YEAR, period_end - INTERVAL 1 YEAR FROM periods
), cells AS (
    SELECT grain, period_start,
           unnest(['shipments', 'total_revenue', 'total_cost', 'margin', 'margin_pct', 'total_km', 'cost_per_km',
                   'margin_per_km', 'otd_pct', 'otd_flag_pct', 'avg_transit_hours', 'revenue_per_tonne']) AS measure,
           time_calc,
           unnest([count(*)::DOUBLE, sum(revenue), sum(cost), sum(earned), sum(earned) / nullif(sum(revenue), 0),
                   sum(distance_km), sum(cost) / nullif(sum(distance_km), 0), sum(earned) / nullif(sum(distance_km), 0),
                   avg(on_time), count(*) FILTER (on_time_flag) / count(*), avg(transit_hours),
                   1000 * sum(revenue) / nullif(sum(weight_kg), 0)]) AS measure_value
    FROM windows JOIN dated_facts ON date BETWEEN since AND until
    GROUP BY grain, period_start, time_calc
)
SELECT * FROM cells WHERE measure_value IS NOT NULL
UNION ALL
SELECT grain, period_start, measure, 'YOY', (coalesce(c.measure_value, 0) - p.measure_value) / p.measure_value
FROM cells p LEFT JOIN (SELECT * FROM cells WHERE time_calc = 'CURRENT') c USING (grain, period_start, measure)
WHERE p.time_calc = 'PY' AND p.measure_value <> 0
