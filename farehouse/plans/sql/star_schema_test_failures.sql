SELECT
    'fact_trips' AS model_name,
    'trip_id' AS column_name,
    'unique' AS test_name,
    trip_id AS failing_value,
    1::BIGINT AS failures
FROM valid_trips
GROUP BY trip_id
HAVING count(*) > 1
UNION ALL
SELECT 'fact_trips', 'payment_type_id', 'relationships', payment_type::VARCHAR, count(*)
FROM valid_trips
ANTI JOIN payment_types ON payment_type = payment_type_id
WHERE payment_type IS NOT NULL
GROUP BY payment_type
