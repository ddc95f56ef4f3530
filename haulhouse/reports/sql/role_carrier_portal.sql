-- uses: gold_fact_shipments
SELECT * EXCLUDE (margin_eur) FROM gold_fact_shipments WHERE carrier_id = 'CAR001'
