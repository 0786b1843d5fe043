SELECT
    grouping(year_month, pickup_borough, pickup_hour, payment_type)::INT AS rollup_mask,
    year_month,
    pickup_borough AS borough,
    pickup_hour,
    payment_type AS payment_type_id,
    count(*) AS trip_count,
    coalesce(sum(total_amount), 0) AS total_revenue,
    avg(fare_amount) AS avg_fare_per_trip
FROM valid_trips
GROUP BY CUBE (year_month, pickup_borough, pickup_hour, payment_type)
HAVING count(*) > 0
