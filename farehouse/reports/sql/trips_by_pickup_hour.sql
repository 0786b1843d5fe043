SELECT pickup_hour, count(*) AS trip_count, row_number() OVER (ORDER BY count(*) DESC, pickup_hour)::INT AS sort_position
FROM valid_trips
GROUP BY pickup_hour
