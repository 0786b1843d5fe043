WITH requested AS (
    SELECT
        if(param_year <> 0 AND param_month <> 0, param_year, year(published))::INT AS source_year,
        if(param_year <> 0 AND param_month <> 0, param_month, month(published))::INT AS source_month,
        count(*) AS request_count
    FROM (SELECT *, logical_date - INTERVAL 4 MONTH AS published FROM run_requests)
    GROUP BY ALL
)
SELECT
    requested.*,
    raw_rows IS NOT NULL AS loaded,
    coalesce(raw_rows, 0) AS bronze_rows,
    coalesce(valid_rows, 0) AS fact_rows
FROM requested
LEFT JOIN (SELECT * FROM month_counts WHERE delivery = 'first') USING (source_year, source_month)
