-- uses: daily_batches
WITH nights AS (
    SELECT unnest(generate_series(min(landing_date), max(landing_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM raw_shipments
), marked AS (
    SELECT *, quarantine_reason IS NULL AS good,
           EXISTS (SELECT 1 FROM raw_carriers c WHERE c.carrier_id = b.carrier_id) AS known
    FROM daily_batches b
), counts AS (
    SELECT load_date, count(*) FILTER (good) AS rows_in_scope, count(*) FILTER (NOT good) AS quarantined,
           count(*) FILTER (good AND (shipment_id IS NULL OR carrier_id IS NULL)) AS null_keys,
           count(*) FILTER (good AND (weight_kg <= 0 OR linehaul_cost_eur <= 0)) AS nonpositive_rows,
           count(*) FILTER (good AND delivery_ts <= pickup_ts) AS bad_time_rows,
           count(*) FILTER (good AND NOT known) AS orphan_rows
    FROM nights LEFT JOIN marked USING (load_date) GROUP BY load_date
)
SELECT *, (sign(null_keys) + sign(nonpositive_rows) + sign(bad_time_rows) + sign(orphan_rows)
           + (rows_in_scope NOT BETWEEN 500 AND 10000)::INT
           + (100 * quarantined > greatest(rows_in_scope, 1))::INT) AS failed_checks,
       failed_checks = 0 AS passed
FROM counts
