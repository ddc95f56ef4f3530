-- uses: dated_facts, gold_dim_date
WITH days AS (
    SELECT service_type, date, count(*) AS shipments, sum(revenue)::DOUBLE AS total_revenue,
           sum(earned) / nullif(sum(revenue), 0) AS margin_pct
    FROM dated_facts GROUP BY ALL
), shifted AS (
    SELECT * REPLACE ((date + INTERVAL 1 YEAR)::DATE AS date) FROM days
)
SELECT coalesce(c.service_type, p.service_type) AS service_type, coalesce(c.date, p.date) AS date,
       c.shipments, c.total_revenue, c.margin_pct,
       p.shipments AS py_shipments, p.total_revenue AS py_total_revenue, p.margin_pct AS py_margin_pct
FROM days c FULL JOIN shifted p ON c.date = p.date AND c.service_type IS NOT DISTINCT FROM p.service_type
WHERE coalesce(c.date, p.date) IN (SELECT date FROM gold_dim_date)
