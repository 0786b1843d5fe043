SELECT trip_id, trip_distance, fare_amount, trip_duration_minutes
FROM valid_trips
ORDER BY md5('42|' || trip_id)
LIMIT 5000
