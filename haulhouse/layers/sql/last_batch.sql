-- uses: daily_batches
SELECT * EXCLUDE (load_date) FROM daily_batches WHERE load_date = (SELECT max(landing_date) FROM raw_shipments)
