SELECT
    pickup_borough,
    dropoff_borough,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS origin_share,
    coalesce(sum(total_amount), 0) AS total_revenue,
    avg(trip_duration_minutes) AS avg_duration_minutes,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM valid_trips
GROUP BY pickup_borough, dropoff_borough
