SELECT
    payment_type AS payment_type_id,
    payment_type_description,
    count(*) AS trip_count,
    coalesce(sum(total_amount), 0) AS total_revenue,
    coalesce(sum(tip_amount), 0) AS total_tips,
    avg(fare_amount) AS avg_fare_per_trip
FROM valid_trips
LEFT JOIN payment_types ON payment_types.payment_type_id = payment_type
GROUP BY ALL
