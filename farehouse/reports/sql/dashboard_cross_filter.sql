WITH trips AS (
    SELECT
        *,
        year_month IN (202602, 202603) AS in_months,
        pickup_borough = 'Eastmarrow' AS in_borough,
        pickup_hour IN (17, 18) AS in_hours
    FROM valid_trips
),
charts AS (
    SELECT 'month' AS visual_name, strftime(pickup, '%B %Y') AS member_label, * FROM trips WHERE in_borough AND in_hours
    UNION ALL SELECT 'borough', pickup_borough, * FROM trips WHERE in_months AND in_hours
    UNION ALL SELECT 'hour', pickup_hour::VARCHAR, * FROM trips WHERE in_months AND in_borough
)
SELECT
    visual_name,
    member_label,
    count(*) AS trip_count,
    coalesce(sum(total_amount), 0) AS total_revenue,
    avg(fare_amount) AS avg_fare_per_trip
FROM charts
GROUP BY ALL
UNION ALL
SELECT 'cards', 'all', count(*), coalesce(sum(total_amount), 0), avg(fare_amount)
FROM trips
WHERE in_months AND in_borough AND in_hours
