SELECT
    year_month,
    row_number() OVER (PARTITION BY year_month ORDER BY count(*) DESC, pulocationid, dolocationid)::INT AS route_rank,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    pickup_zone,
    dropoff_zone,
    count(*) AS trip_count,
    coalesce(sum(total_amount), 0) AS total_revenue
FROM valid_trips
GROUP BY year_month, pulocationid, dolocationid, pickup_zone, dropoff_zone
QUALIFY route_rank <= 10
