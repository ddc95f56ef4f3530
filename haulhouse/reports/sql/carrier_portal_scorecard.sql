-- uses: carrier_scorecard
SELECT * EXCLUDE (margin_eur, margin_pct) FROM carrier_scorecard WHERE carrier_id = 'CAR001'
