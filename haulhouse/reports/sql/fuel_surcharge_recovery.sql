-- uses: star_facts, silver_fuel_purchases
WITH bought AS (
    SELECT carrier_id, strftime(purchase_date, '%Y-%m') AS year_month, sum(litres) AS volume,
           sum(litres * price_per_litre_eur::DECIMAL(24, 8)) AS spend
    FROM silver_fuel_purchases GROUP BY ALL
), paid AS (
    SELECT carrier_id, year_month, sum(distance_km) AS km, sum(cost - linehaul_cost_eur::DECIMAL(24, 8)) AS surcharge
    FROM star_facts GROUP BY ALL
)
SELECT carrier_id, year_month, coalesce(volume, 0)::BIGINT AS litres, coalesce(spend, 0)::DOUBLE AS fuel_spend_eur,
       coalesce(km, 0)::BIGINT AS total_km, coalesce(surcharge, 0)::DOUBLE AS surcharge_eur,
       surcharge_eur / nullif(fuel_spend_eur, 0) AS recovery_ratio
FROM bought FULL JOIN paid USING (carrier_id, year_month)
WHERE carrier_id IS NOT NULL AND year_month IS NOT NULL
