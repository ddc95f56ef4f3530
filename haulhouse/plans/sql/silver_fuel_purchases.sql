SELECT purchase_id, carrier_id, try_cast(purchase_date AS DATE) AS purchase_date, try_cast(litres AS INT) AS litres,
       try_cast(price_per_litre_eur AS DOUBLE) AS price_per_litre_eur, country
FROM (SELECT DISTINCT * FROM raw_fuel)
