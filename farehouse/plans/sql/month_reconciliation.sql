SELECT
    source_year,
    source_month,
    bronze.raw_rows AS bronze_rows,
    bronze.raw_rows - bronze.valid_rows - bronze.failing_rows AS duplicate_rows,
    coalesce(stale.valid_rows, 0) AS silver_rows,
    coalesce(stale.failing_rows, 0) AS quarantine_rows,
    silver_rows AS fact_rows,
    bronze_rows - duplicate_rows - silver_rows - quarantine_rows AS unexplained_rows,
    unexplained_rows = 0 AS balanced
FROM month_counts AS bronze
NATURAL JOIN latest_delivery
LEFT JOIN (SELECT * FROM month_counts WHERE delivery = 'first') AS stale USING (source_year, source_month)
