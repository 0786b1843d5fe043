WITH verdicts AS (
    SELECT
        source_year,
        source_month,
        coalesce(
            trip_distance > 0 AND fare_amount >= 0 AND pickup < dropoff
            AND pulocationid BETWEEN 1 AND 265 AND dolocationid BETWEEN 1 AND 265,
            false
        ) AS was_valid,
        len(failure_reasons) = 0 AS is_valid
    FROM judged
    WHERE delivery = 'first'
)
SELECT
    source_year,
    source_month,
    count(*) FILTER (was_valid) AS rows_before,
    count(*) FILTER (was_valid AND NOT is_valid) AS rows_deleted,
    count(*) FILTER (is_valid AND NOT was_valid) AS rows_inserted,
    count(*) FILTER (is_valid) AS rows_after,
    count(*) FILTER (NOT is_valid) AS quarantined_after
FROM verdicts
GROUP BY ALL
