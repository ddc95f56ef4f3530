-- uses: star_facts, dated_facts, gold_dim_carriers
WITH shares AS (
    SELECT year_month AS period, carrier_id, sum(on_time) / count(*) AS otd_pct FROM dated_facts GROUP BY ALL
    UNION ALL
    SELECT 'all', carrier_id, sum(on_time) / count(*) FROM star_facts GROUP BY carrier_id
)
SELECT period, count(c.carrier_id) AS carriers, count(c.carrier_id) FILTER (otd_pct IS NULL) AS idle_carriers,
       count(c.carrier_id) FILTER (coalesce(otd_pct, 0) < 0.85) AS carriers_below_sla
FROM (SELECT period FROM shares UNION SELECT 'all')
LEFT JOIN gold_dim_carriers c ON true
LEFT JOIN shares USING (period, carrier_id)
GROUP BY period
