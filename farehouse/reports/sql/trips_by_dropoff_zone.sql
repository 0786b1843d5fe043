SELECT
    dolocationid AS dropoff_location_id, borough, zone_name, service_zone,
    count(*) AS trip_count,
    coalesce(sum(total_amount), 0) AS total_revenue,
    avg(fare_amount) AS avg_fare_per_trip
FROM valid_trips
JOIN zone_lookup ON locationid = dolocationid
GROUP BY ALL
