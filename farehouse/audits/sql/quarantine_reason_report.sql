WITH verdicts AS (
    SELECT
        *,
        unnest([
            'trip_distance_not_positive', 'fare_amount_negative', 'pickup_not_before_dropoff', 'pickup_year_implausible',
            'invalid_pickup_location_id', 'invalid_dropoff_location_id', 'pickup_month_mismatch'
        ]) AS failure_reason
    FROM judged
    WHERE delivery = 'first'
)
SELECT
    source_year, source_month, failure_reason,
    count(*) FILTER (failure_reason IN failure_reasons) AS failed_rows,
    count(*) FILTER ([failure_reason] = failure_reasons) AS sole_reason_rows,
    failed_rows / count(*) AS failed_share,
    coalesce(sum(abs(total_amount)) FILTER (failure_reason IN failure_reasons), 0) AS amount_held
FROM verdicts
GROUP BY source_year, source_month, failure_reason
