SELECT
    d::DATE AS date_day,
    year(d)::INT AS year,
    month(d)::INT AS month,
    day(d)::INT AS day,
    (isodow(d) % 7 + 1)::INT AS day_of_week,
    dayname(d) AS day_name,
    monthname(d) AS month_name,
    isodow(d) >= 6 AS is_weekend,
    holiday_name IS NOT NULL AS is_holiday,
    holiday_name,
    strftime(d, '%Y%m')::INT AS year_month,
    strftime(d, '%B %Y') AS year_month_label
FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS calendar(d)
LEFT JOIN holiday_dates ON holiday_date = d
