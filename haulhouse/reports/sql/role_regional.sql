-- uses: star_facts
SELECT origin_city, carrier_id,
       count(*) AS shipments, sum(revenue)::DOUBLE AS total_revenue, sum(earned)::DOUBLE AS margin,
       sum(earned) / nullif(sum(revenue), 0) AS margin_pct, sum(cost) / nullif(sum(distance_km), 0) AS cost_per_km,
       avg(on_time) AS otd_pct,
       count(*) / sum(count(*)) OVER () AS shipment_share
FROM star_facts
WHERE origin_city IN ('Brakkemond', 'Oltersluis', 'Wendelvoort', 'Kessemeer', 'Zuiverhaal')
GROUP BY origin_city, carrier_id
