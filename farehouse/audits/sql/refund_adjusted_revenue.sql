-- Equal trips are numbered, and so are equal refunds; the n-th refund cancels the n-th trip.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY vendorid, pickup, dropoff, pulocationid, dolocationid, fare_amount, total_amount
        ) AS nth
    FROM judged
    WHERE delivery = 'first' AND (len(failure_reasons) = 0 OR fare_amount < 0)
),
refunds AS (
    SELECT
        vendorid, pickup, dropoff, pulocationid, dolocationid, nth,
        -fare_amount AS fare_amount, 0 - total_amount AS total_amount, true AS is_cancelled
    FROM numbered
    WHERE numbered.fare_amount < 0
)
SELECT
    pickup_date,
    count(*) AS trip_count,
    coalesce(sum(total_amount), 0) AS gross_revenue,
    count(is_cancelled) AS refunded_trips,
    coalesce(sum(total_amount) FILTER (is_cancelled), 0) AS refunded_amount,
    coalesce(sum(total_amount) FILTER (is_cancelled IS NULL), 0) AS net_revenue
FROM numbered
NATURAL LEFT JOIN refunds
WHERE len(failure_reasons) = 0
GROUP BY ALL
