WITH flawed_months AS (
    SELECT year_month FROM valid_trips GROUP BY year_month, trip_id HAVING count(*) > 1
    UNION
    SELECT year_month
    FROM valid_trips
    ANTI JOIN payment_types ON payment_type = payment_type_id
    WHERE payment_type IS NOT NULL
)
SELECT
    source_year,
    source_month,
    raw_rows AS records_ingested,
    valid_rows AS records_processed,
    failing_rows AS records_quarantined,
    valid_rows AS records_loaded,
    if(source_year * 100 + source_month >= (SELECT min(year_month) FROM flawed_months), 'FAILED', 'SUCCESS')
        AS run_status
FROM month_counts
WHERE delivery = 'first'
