WITH in_cents AS (
    SELECT
        *,
        list_transform([
            total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, cbd_congestion_fee
        ], lambda amount: try_cast(try_cast(amount::VARCHAR AS DECIMAL(30, 2)) * 100 AS BIGINT)) AS cents
    FROM valid_trips
)
SELECT
    source_year, source_month, vendorid,
    count(*) AS trip_count,
    count(*) - count(gap) AS missing_total_trips,
    count(*) FILTER (gap <> 0) AS mismatched_trips,
    coalesce(sum(gap), 0)::BIGINT AS net_gap_cents,
    coalesce(sum(abs(gap)), 0)::BIGINT AS absolute_gap_cents
FROM (SELECT *, cents[1] - coalesce(list_sum(cents[2:]), 0) AS gap FROM in_cents)
GROUP BY ALL
