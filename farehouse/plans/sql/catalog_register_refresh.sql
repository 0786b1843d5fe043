WITH layers AS (
    SELECT
        unnest(['bronze_trips', 'silver_trips', 'quarantine_trips', 'run_log']) AS table_name,
        unnest([raw_rows, valid_rows, failing_rows, 0]) AS row_count,
        source_year * 100 + source_month = (SELECT max(source_year * 100 + source_month) FROM raw_trips) AS is_latest
    FROM month_counts
    WHERE delivery = 'first'
)
SELECT table_name, sum(if(is_latest, 0, row_count))::BIGINT AS rows_registered, sum(row_count)::BIGINT AS rows_refreshed
FROM layers
GROUP BY ALL
