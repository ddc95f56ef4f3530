-- uses: merged_shipments, last_batch
WITH scope AS (
    SELECT * FROM merged_shipments WHERE pickup_ts::DATE = (SELECT max(landing_date) FROM raw_shipments)
), faults(check_name, observed) AS (
    SELECT 'no_null_keys', count(*) FROM scope WHERE shipment_id IS NULL OR carrier_id IS NULL
    UNION ALL SELECT 'shipment_id_unique', count(*) FROM (SELECT 1 FROM scope GROUP BY shipment_id HAVING count(*) > 1)
    UNION ALL SELECT 'no_nonpositive_measures', count(*) FROM scope WHERE weight_kg <= 0 OR linehaul_cost_eur <= 0
    UNION ALL SELECT 'delivery_after_pickup', count(*) FROM scope WHERE delivery_ts <= pickup_ts
    UNION ALL SELECT 'carrier_fk_integrity', count(*) FROM scope ANTI JOIN raw_carriers USING (carrier_id)
), checks AS (
    SELECT *, observed = 0 AS passed FROM faults
    UNION ALL SELECT 'daily_volume_in_band', count(*), count(*) BETWEEN 500 AND 10000 FROM scope
    UNION ALL SELECT 'quarantine_rate_below_1pct', count(*), 100 * count(*) <= (SELECT greatest(count(*), 1) FROM scope)
    FROM last_batch WHERE quarantine_reason IS NOT NULL
)
SELECT *, bool_and(passed) OVER () AS gate_passed FROM checks
