-- uses: dated_facts, gold_dim_date
WITH quarters AS (
    SELECT lane_id, year, quarter, count(*) AS n, sum(revenue) AS revenue, sum(earned) AS margin, avg(on_time) AS otd
    FROM dated_facts GROUP BY ALL
)
SELECT lane_id, year, quarter,
       (coalesce(c.n, 0) - p.n) / p.n AS shipments_yoy,
       (coalesce(c.revenue, 0) - p.revenue) / nullif(p.revenue, 0) AS total_revenue_yoy,
       (coalesce(c.margin, 0) - p.margin) / nullif(p.margin, 0) AS margin_yoy,
       (coalesce(c.otd, 0) - p.otd) / nullif(p.otd, 0) AS otd_pct_yoy
FROM (SELECT * REPLACE (year + 1 AS year) FROM quarters) p
SEMI JOIN gold_dim_date USING (year, quarter)
LEFT JOIN quarters c USING (lane_id, year, quarter)
