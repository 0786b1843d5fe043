SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, whole_passengers AS passenger_count, trip_distance,
    whole_rate_code AS ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    airport_fee, cbd_congestion_fee, source_year AS year, source_month AS month, trip_key, failure_reasons
FROM judged
WHERE delivery = 'first' AND len(failure_reasons) > 0
