SELECT floor(trip_duration_minutes / 5)::BIGINT * 5 AS bin_start_minutes, count(*) AS trip_count
FROM valid_trips
GROUP BY ALL
