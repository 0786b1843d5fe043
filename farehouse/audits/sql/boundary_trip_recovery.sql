SELECT
    source_year * 100 + source_month AS source_year_month,
    strftime(pickup, '%Y%m')::INT AS pickup_year_month,
    count(*) AS stray_rows,
    count(*) FILTER (is_loaded) AS already_loaded_rows,
    count(*) FILTER (NOT is_loaded) AS recoverable_rows,
    coalesce(sum(total_amount) FILTER (NOT is_loaded), 0) AS recoverable_revenue
FROM (
    SELECT *, trip_id IN (SELECT trip_id FROM valid_trips) AS is_loaded
    FROM judged
    WHERE delivery = 'first' AND failure_reasons = ['pickup_month_mismatch']
)
GROUP BY ALL
