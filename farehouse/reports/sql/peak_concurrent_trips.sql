WITH changes AS (
    SELECT pickup AS instant, 1 AS step FROM valid_trips
    UNION ALL SELECT dropoff, -1 FROM valid_trips
    UNION ALL SELECT DISTINCT pickup_date::TIMESTAMP, 0 FROM valid_trips
),
levels AS (
    SELECT instant, count(*) FILTER (step = 1) AS pickups, sum(sum(step)) OVER (ORDER BY instant) AS under_way
    FROM changes
    GROUP BY instant
)
SELECT
    instant::DATE AS pickup_date,
    sum(pickups)::BIGINT AS trip_count,
    max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
HAVING trip_count > 0
