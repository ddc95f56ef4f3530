-- uses: dated_facts, gold_dim_date, gold_dim_carriers, gold_dim_lanes
WITH windows AS (
    SELECT strftime(date, '%Y-%m') AS period, unnest(['CURRENT', 'YTD', 'PY']) AS time_calc,
           unnest([date, date_trunc('year', date), date - INTERVAL 1 YEAR]) AS since,
           unnest([last_day(date), last_day(date), last_day(date - INTERVAL 1 YEAR)]) AS until
    FROM gold_dim_date WHERE day(date) = 1
), inside AS (
    SELECT * FROM windows JOIN dated_facts ON date BETWEEN since AND until
), used AS (
    SELECT period, time_calc, coalesce(sum(earned), 0) AS total FROM inside GROUP BY ALL
), weak_carriers AS (
    SELECT period, time_calc, count(c.carrier_id) FILTER (coalesce(otd_pct, 0) < 0.85) AS carriers_below_sla
    FROM used LEFT JOIN gold_dim_carriers c ON true
    LEFT JOIN (SELECT period, time_calc, carrier_id, sum(on_time) / count(*) AS otd_pct FROM inside GROUP BY ALL)
        USING (period, time_calc, carrier_id)
    GROUP BY ALL
), weak_lanes AS (
    SELECT period, time_calc,
           count(*) FILTER (2 * coalesce(own, 0) * (SELECT count(*) FROM gold_dim_lanes) < total) AS lanes_below
    FROM used JOIN gold_dim_lanes ON true
    LEFT JOIN (SELECT period, time_calc, lane_id, sum(earned) AS own FROM inside GROUP BY ALL)
        USING (period, time_calc, lane_id)
    GROUP BY period, time_calc
)
SELECT period AS year_month, time_calc, carriers_below_sla, lanes_below
FROM weak_carriers JOIN weak_lanes USING (period, time_calc)
