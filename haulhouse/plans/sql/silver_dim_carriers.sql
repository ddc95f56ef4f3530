SELECT carrier_id, carrier_name, home_country, try_cast(c.fleet_size AS INT) AS fleet_size,
       try_cast(c.safety_rating AS DOUBLE) AS safety_rating,
       try_cast(c.contracted_rate_per_km_eur AS DOUBLE) AS contracted_rate_per_km_eur, max(landing_date) AS landing_date
FROM raw_carriers c
GROUP BY carrier_id, carrier_name, home_country, c.fleet_size, c.safety_rating, c.contracted_rate_per_km_eur
