WITH runs AS (
    SELECT DISTINCT ON (run_id) * FROM run_history ORDER BY ALL DESC NULLS LAST
)
SELECT
    source_year,
    source_month,
    count(*) AS run_count,
    count(*) FILTER (run_status = 'SUCCESS') AS success_count,
    max(run_date) FILTER (run_status = 'SUCCESS') AS last_success_at,
    avg(processing_time_seconds) AS avg_seconds,
    count(*) FILTER (
        records_ingested <> records_processed + records_quarantined OR records_loaded <> records_processed
    ) AS unbalanced_runs,
    nullif(
        count(DISTINCT (records_ingested, records_processed, records_quarantined, records_loaded))
            FILTER (run_status = 'SUCCESS'),
        0
    ) = 1 AS counts_stable
FROM runs
GROUP BY source_year, source_month
