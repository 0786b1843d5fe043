SELECT
    run_id,
    if(is_explicit, param_year, year(published))::INT AS source_year,
    if(is_explicit, param_month, month(published))::INT AS source_month,
    is_explicit,
    CASE WHEN source_year BETWEEN 1 AND 9999 AND source_month BETWEEN 1 AND 12
        THEN printf('year=%04d/month=%02d', source_year, source_month) END AS raw_folder
FROM (
    SELECT
        *,
        coalesce(param_year, 0) <> 0 AND coalesce(param_month, 0) <> 0 AS is_explicit,
        logical_date - INTERVAL 4 MONTH AS published
    FROM run_requests
)
