SELECT 'staging_trips' AS model_name, 'view' AS materialization, count(*) AS row_count FROM valid_trips
UNION ALL SELECT 'fact_trips', 'incremental', count(*) FROM valid_trips
UNION ALL SELECT 'dim_date', 'table', DATE '2030-12-31' - DATE '2020-01-01'
UNION ALL SELECT 'dim_location', 'table', count(*) FROM zone_lookup
UNION ALL SELECT 'dim_payment_type', 'seed', count(*) FROM payment_types
UNION ALL SELECT 'daily_trip_metrics', 'table', count(DISTINCT pickup_date) FROM valid_trips
