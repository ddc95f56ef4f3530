-- uses: star_facts, scorecard_matrix
SELECT shipment_id, year_month, carrier_id, m.carrier_name, origin_city, dest_city, service_type, pickup_ts,
       transit_hours, cost::DOUBLE AS total_cost_eur, customer_revenue_eur, margin::DOUBLE AS margin_eur, on_time_flag
FROM star_facts JOIN scorecard_matrix m USING (year_month, carrier_id)
WHERE margin_decile = 10
