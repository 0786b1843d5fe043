SELECT
    trip_id,
    sum(copies)::BIGINT AS delivered_rows,
    count(*) AS distinct_rows,
    count(DISTINCT (source_year, source_month)) AS month_count,
    count(*) FILTER (len(failure_reasons) = 0) AS valid_rows,
    valid_rows > 1 AS breaks_uniqueness
FROM judged
WHERE delivery = 'first'
GROUP BY trip_id
HAVING delivered_rows >= 2
