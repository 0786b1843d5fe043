SELECT
    year_month,
    dropoff_borough AS borough,
    payment_type_description,
    count(*) AS trip_count,
    coalesce(sum(total_amount), 0) AS total_revenue,
    coalesce(sum(tip_amount), 0) AS total_tips,
    avg(fare_amount) AS avg_fare_per_trip
FROM valid_trips
LEFT JOIN payment_types ON payment_type_id = payment_type
WHERE year(pickup) = 2026 AND isodow(pickup) >= 6
GROUP BY ALL
