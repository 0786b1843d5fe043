SELECT
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    count(*) AS approx_trip_count,
    sum(count(*)) OVER ()::BIGINT AS total_trips
FROM valid_trips
GROUP BY pulocationid, dolocationid
QUALIFY 500 * approx_trip_count >= total_trips
