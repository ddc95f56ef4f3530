-- uses: daily_batches
SELECT * REPLACE (
    CASE WHEN table_name = 'shipments' AND load_type = 'incremental'
         THEN (SELECT coalesce(strftime(max(pickup_ts), '%Y-%m-%dT%H:%M:%S'), '2026-01-15')
               FROM daily_batches WHERE load_date = DATE '2026-01-15' AND quarantine_reason IS NULL)
         ELSE watermark_value END AS watermark_value
)
FROM ingestion_control
