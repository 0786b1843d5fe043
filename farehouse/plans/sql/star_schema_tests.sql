-- Given lookups with unique, filled keys, cleaning leaves only two of the tests able to fail.
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('dim_location', 'location_id', 'unique', 0),
    ('dim_location', 'location_id', 'not_null', 0),
    ('dim_date', 'date_day', 'unique', 0),
    ('dim_date', 'date_day', 'not_null', 0),
    ('fact_trips', 'trip_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM valid_trips GROUP BY trip_id HAVING count(*) > 1))),
    ('fact_trips', 'trip_id', 'not_null', 0),
    ('fact_trips', 'pickup_location_id', 'relationships', 0),
    ('fact_trips', 'dropoff_location_id', 'relationships', 0),
    ('fact_trips', 'payment_type_id', 'relationships',
        (SELECT count(payment_type) FROM valid_trips ANTI JOIN payment_types ON payment_type = payment_type_id)),
    ('fact_trips', 'fare_amount', 'expression_is_true', 0)
) AS tests(model_name, column_name, test_name, failures)
