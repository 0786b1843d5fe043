SELECT sum(total_amount) AS total_revenue, count(DISTINCT trip_id) AS total_trips, avg(fare_amount) AS avg_fare_per_trip
FROM valid_trips
