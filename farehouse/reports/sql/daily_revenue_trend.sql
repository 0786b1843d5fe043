WITH calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS date_day FROM valid_trips
),
daily AS (
    SELECT date_day, count(pickup) AS trip_count, coalesce(sum(total_amount), 0) AS total_revenue
    FROM calendar
    LEFT JOIN valid_trips ON pickup_date = date_day
    GROUP BY ALL
)
SELECT
    *,
    (SELECT avg(total_revenue) FROM daily WHERE date_day BETWEEN today.date_day - 6 AND today.date_day)
        AS revenue_7d_avg,
    (SELECT sum(total_revenue) FROM daily WHERE date_day BETWEEN date_trunc('month', today.date_day) AND today.date_day)
        AS month_to_date_revenue,
    (SELECT total_revenue FROM daily WHERE date_day = today.date_day - 7) AS revenue_week_before
FROM daily AS today
