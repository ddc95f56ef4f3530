-- uses: typed_shipments
SELECT pickup_ts::DATE AS load_date, count(*) AS late_rows,
       count(DISTINCT shipment_id) FILTER (NOT resent) AS missed_shipments,
       count(DISTINCT shipment_id) FILTER (resent) AS resent_shipments,
       max(landing_date - pickup_ts::DATE)::INT AS max_delay_days
FROM (
    SELECT *, bool_or(landing_date <= pickup_ts::DATE) OVER (PARTITION BY shipment_id, pickup_ts::DATE) AS resent
    FROM typed_shipments
)
WHERE landing_date > pickup_ts::DATE
GROUP BY ALL
