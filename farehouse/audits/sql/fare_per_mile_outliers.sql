WITH routes AS (
    SELECT
        pulocationid,
        dolocationid,
        list_sort(list(fare_per_mile))[(count(*) + 1) // 2] AS route_median,
        count(*) AS route_trips
    FROM valid_trips
    GROUP BY pulocationid, dolocationid
)
SELECT
    trip_id, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    fare_per_mile, route_median, route_trips
FROM valid_trips
NATURAL JOIN routes
WHERE route_trips >= 5 AND fare_per_mile > 3 * route_median
