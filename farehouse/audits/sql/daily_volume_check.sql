WITH calendar AS (
    SELECT unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS pickup_date, delivery
    FROM (SELECT make_date(source_year, source_month, 1) AS first_day, delivery FROM latest_delivery)
),
daily AS (
    SELECT
        pickup_date AS date_day,
        count(pickup) AS trip_count,
        median(count(pickup)) OVER (PARTITION BY isodow(pickup_date)) AS weekday_median
    FROM calendar
    LEFT JOIN all_valid USING (pickup_date, delivery)
    GROUP BY pickup_date
)
SELECT
    daily.*,
    CASE WHEN trip_count = 0 THEN 'missing'
         WHEN trip_count < 0.75 * weekday_median THEN 'low'
         WHEN trip_count > 1.25 * weekday_median THEN 'high'
         ELSE 'normal' END AS volume_status,
    holiday_name
FROM daily
LEFT JOIN holiday_dates ON holiday_date = date_day
