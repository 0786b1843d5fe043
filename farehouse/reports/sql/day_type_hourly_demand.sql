WITH calendar AS (
    SELECT unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT date_trunc('month', pickup) AS first_day FROM valid_trips)
),
slots AS (
    SELECT
        pickup_date,
        CASE WHEN holiday_name IS NOT NULL THEN 'holiday' WHEN isodow(pickup_date) >= 6 THEN 'weekend' ELSE 'weekday' END
            AS day_type,
        unnest(range(24))::INT AS pickup_hour
    FROM calendar
    LEFT JOIN holiday_dates ON holiday_date = pickup_date
)
SELECT
    day_type,
    pickup_hour,
    count(DISTINCT pickup_date) AS day_count,
    count(pickup) AS trip_count,
    trip_count / day_count AS trips_per_day,
    avg(fare_amount) AS avg_fare_per_trip
FROM slots
LEFT JOIN valid_trips USING (pickup_date, pickup_hour)
GROUP BY day_type, pickup_hour
