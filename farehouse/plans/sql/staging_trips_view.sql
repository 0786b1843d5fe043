SELECT
    vendorid AS vendor_id, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
    whole_passengers AS passenger_count, trip_distance, whole_rate_code AS rate_code_id, store_and_fwd_flag,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
    cbd_congestion_fee, trip_duration_minutes, pickup_hour, fare_per_mile,
    pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, source_year AS year, source_month AS month
FROM valid_trips
