SELECT
    strftime(first_day, '%B %Y') AS year_month_label,
    strftime(first_day, '%Y%m')::INT AS year_month,
    sum(total_amount) AS total_revenue,
    count(DISTINCT trip_id) AS total_trips,
    avg(fare_amount) AS avg_fare_per_trip
FROM generate_series(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) AS slicer(first_day)
LEFT JOIN valid_trips ON date_trunc('month', pickup) = first_day
GROUP BY first_day
