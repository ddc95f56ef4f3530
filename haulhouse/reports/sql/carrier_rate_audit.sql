-- uses: star_facts
SELECT carrier_id, year_month, count(*) AS shipments, sum(billed)::DOUBLE AS billed_eur,
       sum(agreed)::DOUBLE AS contracted_eur, count(*) FILTER (billed > agreed) AS overbilled_shipments,
       coalesce(sum(billed - agreed) FILTER (billed > agreed), 0)::DOUBLE AS overbilled_eur
FROM (
    SELECT carrier_id, year_month, linehaul_cost_eur::DECIMAL(24, 8) AS billed,
           distance_km * contracted_rate_per_km_eur::DECIMAL(24, 8) AS agreed
    FROM star_facts
)
WHERE year_month IS NOT NULL AND billed IS NOT NULL AND agreed IS NOT NULL
GROUP BY ALL
