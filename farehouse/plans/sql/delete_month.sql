SELECT *, if(layer_name <> 'raw' AND source_year = 2025 AND source_month = 8, 0, rows_before) AS rows_after
FROM (
    SELECT
        unnest(['raw', 'bronze', 'silver', 'quarantine', 'fact']) AS layer_name,
        source_year,
        source_month,
        unnest([raw_rows, raw_rows, valid_rows, failing_rows, valid_rows]) AS rows_before
    FROM month_counts
    WHERE delivery = 'first'
)
