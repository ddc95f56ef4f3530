-- uses: typed_shipments
SELECT * FROM typed_shipments
WHERE pickup_ts > (
    SELECT coalesce(max(try_cast(watermark_value AS TIMESTAMP)), TIMESTAMP '2025-01-01 00:00:00')
    FROM ingestion_control WHERE table_name = 'shipments'
)
