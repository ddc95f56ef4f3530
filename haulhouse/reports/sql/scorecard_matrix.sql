-- uses: carrier_scorecard
SELECT year_month, carrier_id, carrier_name, shipments, margin_pct, otd_pct,
       (ntile(10) OVER (PARTITION BY year_month ORDER BY margin_pct DESC NULLS LAST, carrier_id))::INT AS margin_decile,
       otd_pct < 0.85 AS below_sla
FROM carrier_scorecard
