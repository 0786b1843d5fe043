WITH cells AS (
    SELECT * FROM (SELECT source_year, source_month, COLUMNS(* EXCLUDE (source_year, source_month))::VARCHAR FROM raw_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_year, source_month))))
),
typed AS (
    SELECT
        *,
        if(column_name LIKE '%datetime' OR column_name = 'store_and_fwd_flag', NULL, cell)::DOUBLE AS as_number,
        if(column_name LIKE '%datetime', cell, NULL)::TIMESTAMP AS as_time
    FROM cells
)
SELECT
    source_year, source_month, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    min(as_number) AS min_number, max(as_number) AS max_number,
    min(as_time) AS min_time, max(as_time) AS max_time
FROM typed
GROUP BY ALL
