-- uses: screened_versions
SELECT * EXCLUDE (landing_date, seniority), pickup_ts::DATE AS load_date
FROM screened_versions
WHERE pickup_ts IS NOT NULL
QUALIFY seniority = min(seniority) OVER (PARTITION BY pickup_ts::DATE, shipment_id)
