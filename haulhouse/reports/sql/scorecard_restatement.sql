-- uses: costed_versions, carrier_scorecard
WITH closed AS (
    SELECT strftime(pickup_ts, '%Y-%m') AS year_month, carrier_id, count(*) AS shipments,
           try_cast(round(sum(revenue), 2) AS DECIMAL(14, 2)) AS total_revenue_eur,
           try_cast(sum(margin) AS DECIMAL(14, 2)) AS margin_eur
    FROM costed_versions v
    WHERE is_fact AND carrier_id IS NOT NULL AND landing_date <= last_day(pickup_ts) AND NOT EXISTS (
        SELECT 1 FROM costed_versions newer
        WHERE newer.shipment_id IS NOT DISTINCT FROM v.shipment_id AND newer.seniority < v.seniority
          AND newer.landing_date <= last_day(v.pickup_ts)
    )
    GROUP BY ALL
)
SELECT year_month, carrier_id,
       coalesce(c.shipments, 0) AS closed_shipments, coalesce(n.shipments, 0) AS current_shipments,
       coalesce(c.total_revenue_eur, 0) AS closed_revenue_eur, coalesce(n.total_revenue_eur, 0) AS current_revenue_eur,
       coalesce(c.margin_eur, 0) AS closed_margin_eur, coalesce(n.margin_eur, 0) AS current_margin_eur
FROM closed c FULL JOIN carrier_scorecard n USING (year_month, carrier_id)
WHERE closed_shipments <> current_shipments OR closed_revenue_eur <> current_revenue_eur
   OR closed_margin_eur <> current_margin_eur
