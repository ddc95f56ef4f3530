-- uses: gold_fact_shipments, gold_dim_date, gold_dim_carriers, gold_dim_lanes, silver_shipments
SELECT 'gold_fact_shipments' AS table_name, (SELECT count(*) FROM gold_fact_shipments) AS row_count,
       count(*) AS unmatched_rows, NULL::BIGINT AS unused_members
FROM silver_shipments ANTI JOIN gold_dim_lanes USING (lane_id) WHERE status = 'Delivered'
UNION ALL
SELECT 'gold_dim_date', (SELECT count(*) FROM gold_dim_date),
       (SELECT count(*) FROM gold_fact_shipments ANTI JOIN gold_dim_date USING (date_key)),
       (SELECT count(*) FROM gold_dim_date ANTI JOIN gold_fact_shipments USING (date_key))
UNION ALL
SELECT 'gold_dim_carriers', (SELECT count(*) FROM gold_dim_carriers),
       (SELECT count(*) FROM gold_fact_shipments ANTI JOIN gold_dim_carriers USING (carrier_id)),
       (SELECT count(*) FROM gold_dim_carriers ANTI JOIN gold_fact_shipments USING (carrier_id))
UNION ALL
SELECT 'gold_dim_lanes', (SELECT count(*) FROM gold_dim_lanes),
       (SELECT count(*) FROM gold_fact_shipments ANTI JOIN gold_dim_lanes USING (lane_id)),
       (SELECT count(*) FROM gold_dim_lanes ANTI JOIN gold_fact_shipments USING (lane_id))
