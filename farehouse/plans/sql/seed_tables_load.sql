SELECT
    'payment_types' AS seed_name,
    payment_type_id,
    NULL::DATE AS holiday_date,
    nullif(payment_type_description, '') AS description
FROM payment_types
UNION ALL
SELECT 'holiday_dates', NULL, holiday_date, nullif(holiday_name, '') FROM holiday_dates
