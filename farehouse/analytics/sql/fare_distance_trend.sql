SELECT
    count(*) AS trip_count,
    if(count(DISTINCT trip_distance) > 1, covar_pop(fare_amount, trip_distance) / var_pop(trip_distance), NULL) AS slope,
    avg(fare_amount) - slope * avg(trip_distance) AS intercept,
    CASE WHEN slope IS NULL THEN NULL
         WHEN count(DISTINCT fare_amount) = 1 THEN 1
         ELSE corr(fare_amount, trip_distance) ** 2 END AS r_squared
FROM valid_trips
WHERE isfinite(trip_distance) AND isfinite(fare_amount)
