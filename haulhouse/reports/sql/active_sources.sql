SELECT table_filter, (dense_rank() OVER (PARTITION BY table_filter ORDER BY priority))::INT AS load_order,
       sources.* EXCLUDE (is_active, priority)
FROM (SELECT DISTINCT * FROM ingestion_control WHERE is_active) sources
JOIN (VALUES ('*'), ('shipments')) filters(table_filter) ON table_filter IN ('*', table_name)
