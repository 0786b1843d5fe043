WITH leaving AS (
    SELECT pulocationid AS location_id, date_trunc('hour', pickup) AS hour_start, count(*) AS trips
    FROM valid_trips
    GROUP BY ALL
),
entering AS (
    SELECT dolocationid AS location_id, date_trunc('hour', dropoff) AS hour_start, count(*) AS trips
    FROM valid_trips
    GROUP BY ALL
)
SELECT
    location_id,
    hour_start,
    coalesce(leaving.trips, 0) AS departures,
    coalesce(entering.trips, 0) AS arrivals,
    arrivals - departures AS net_arrivals,
    sum(net_arrivals) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM leaving
FULL JOIN entering USING (location_id, hour_start)
