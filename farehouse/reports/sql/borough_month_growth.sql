WITH grid AS (
    SELECT
        borough,
        strftime(unnest((
            SELECT generate_series(date_trunc('month', min(pickup)), max(pickup), INTERVAL 1 MONTH) FROM valid_trips
        )), '%Y%m')::INT AS year_month
    FROM (SELECT DISTINCT borough FROM zone_lookup)
),
monthly AS (
    SELECT borough, grid.year_month, count(pickup) AS trip_count, coalesce(sum(total_amount), 0) AS total_revenue
    FROM grid
    LEFT JOIN valid_trips ON pickup_borough IS NOT DISTINCT FROM borough AND valid_trips.year_month = grid.year_month
    GROUP BY ALL
)
SELECT
    *,
    total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY year_month), 0) AS revenue_share,
    total_revenue / nullif(lag(total_revenue) OVER (PARTITION BY borough ORDER BY year_month), 0) AS growth_factor
FROM monthly
