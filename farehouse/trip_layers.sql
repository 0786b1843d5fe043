-- The layers of the lake, stated over an extract. `delivery` names the trip table a row came from.
WITH delivered AS (
    SELECT 'first' AS delivery, * FROM raw_trips
    UNION ALL BY NAME SELECT 'reissue' AS delivery, * FROM reissued_trips
    UNION ALL BY NAME SELECT 'extended' AS delivery, * FROM extended_trips
),

-- One row per distinct delivered row, with its number of copies.
distinct_rows AS (
    SELECT *, count(*) AS copies FROM delivered GROUP BY ALL
),

identified AS (
    SELECT
        *,
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        try_cast(trunc(passenger_count) AS INT) AS whole_passengers,
        try_cast(trunc(ratecodeid) AS INT) AS whole_rate_code,
        list_transform([
            vendorid::VARCHAR, pickup::VARCHAR, dropoff::VARCHAR, pulocationid::VARCHAR, dolocationid::VARCHAR,
            fare_amount::VARCHAR, whole_passengers::VARCHAR, trip_distance::VARCHAR, total_amount::VARCHAR,
            tip_amount::VARCHAR
        ], lambda part: replace(replace(part, 'nan', 'NaN'), 'inf', 'Infinity')) AS identity_text
    FROM distinct_rows
),

judged AS (
    SELECT
        trip.*,
        sha256(coalesce(list_aggregate(identity_text, 'string_agg', '|'), '')) AS trip_key,
        md5(array_to_string(
            list_transform(identity_text, lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')), '-'
        )) AS trip_id,
        pickup::DATE AS pickup_date,
        origin.borough AS pickup_borough,
        origin.zone_name AS pickup_zone,
        destination.borough AS dropoff_borough,
        destination.zone_name AS dropoff_zone,
        list_filter([
            if(trip_distance > 0, NULL, 'trip_distance_not_positive'),
            if(fare_amount >= 0, NULL, 'fare_amount_negative'),
            if(pickup < dropoff, NULL, 'pickup_not_before_dropoff'),
            if(year(pickup) BETWEEN 2020 AND 2027, NULL, 'pickup_year_implausible'),
            if(origin.locationid IS NOT NULL, NULL, 'invalid_pickup_location_id'),
            if(destination.locationid IS NOT NULL, NULL, 'invalid_dropoff_location_id'),
            if(year(pickup) = source_year AND month(pickup) = source_month, NULL, 'pickup_month_mismatch')
        ], lambda reason: reason IS NOT NULL) AS failure_reasons
    FROM identified AS trip
    LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
),

-- The valid trips of all deliveries.
all_valid AS (
    SELECT
        *,
        hour(pickup)::INT AS pickup_hour,
        (year(pickup) * 100 + month(pickup))::INT AS year_month,
        date_diff('second', date_trunc('second', pickup), date_trunc('second', dropoff)) / 60
            AS trip_duration_minutes,
        fare_amount / trip_distance AS fare_per_mile
    FROM judged
    WHERE len(failure_reasons) = 0
),

valid_trips AS (
    SELECT * FROM all_valid WHERE delivery = 'first'
),

silver AS (
    SELECT
        delivery, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, whole_passengers AS passenger_count,
        trip_distance, whole_rate_code AS ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
        payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
        source_year AS year, source_month AS month, trip_key, trip_duration_minutes, pickup_hour, fare_per_mile,
        pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
    FROM all_valid
),

wide_fact AS (
    SELECT
        delivery, trip_id, vendorid AS vendor_id, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
        pickup_date, pickup_hour, whole_passengers AS passenger_count, trip_distance, trip_duration_minutes,
        whole_rate_code AS rate_code_id, store_and_fwd_flag, pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id, payment_type AS payment_type_id, fare_amount, fare_per_mile,
        extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
        airport_fee, cbd_congestion_fee, source_year AS year, source_month AS month,
        quoted_wait_minutes, dispatch_note
    FROM all_valid
),

fact AS (
    SELECT * EXCLUDE (quoted_wait_minutes, dispatch_note) FROM wide_fact
),

month_counts AS (
    SELECT
        delivery,
        source_year,
        source_month,
        sum(copies)::BIGINT AS raw_rows,
        count(*) FILTER (len(failure_reasons) = 0) AS valid_rows,
        count(*) FILTER (len(failure_reasons) > 0) AS failing_rows,
        coalesce(sum(total_amount) FILTER (len(failure_reasons) = 0), 0) AS valid_revenue
    FROM judged
    GROUP BY ALL
),

-- For each month of the first or the reissued trips, the delivery that is current.
latest_delivery AS (
    SELECT source_year, source_month, if(bool_or(delivery = 'reissue'), 'reissue', 'first') AS delivery
    FROM delivered
    WHERE delivered.delivery <> 'extended'
    GROUP BY source_year, source_month
)
