SELECT * EXCLUDE (run_date, processing_time_seconds) FROM run_history
UNION ALL
SELECT
    printf('load-%04d-%02d', source_year, source_month), source_year, source_month,
    raw_rows, valid_rows, failing_rows, valid_rows, 'SUCCESS'
FROM month_counts
WHERE delivery = 'first'
