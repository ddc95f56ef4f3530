-- uses: screened_versions, last_batch
WITH stored AS (
    SELECT * EXCLUDE (landing_date, quarantine_reason, seniority)
    FROM screened_versions
    WHERE landing_date < (SELECT max(landing_date) FROM raw_shipments)
    QUALIFY seniority = min(seniority) OVER (PARTITION BY shipment_id) AND quarantine_reason IS NULL
), good AS (
    SELECT * EXCLUDE (quarantine_reason) FROM last_batch WHERE quarantine_reason IS NULL
)
SELECT * FROM stored ANTI JOIN good USING (shipment_id)
UNION ALL
SELECT * FROM good
