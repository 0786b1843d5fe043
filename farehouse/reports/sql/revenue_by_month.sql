SELECT
    strftime(first_day, '%Y%m')::INT AS year_month,
    strftime(first_day, '%B %Y') AS year_month_label,
    coalesce(sum(total_amount), 0) AS total_revenue
FROM generate_series(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) AS chart(first_day)
LEFT JOIN valid_trips ON date_trunc('month', pickup) = first_day
GROUP BY first_day
