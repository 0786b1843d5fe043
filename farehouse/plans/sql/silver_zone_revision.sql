WITH revised AS (
    SELECT
        trip_key,
        count(*) AS row_count,
        origin.borough AS pickup_borough,
        origin.zone_name AS pickup_zone,
        destination.borough AS dropoff_borough,
        destination.zone_name AS dropoff_zone
    FROM judged
    JOIN zone_lookup_revised AS origin ON origin.locationid = pulocationid
    JOIN zone_lookup_revised AS destination ON destination.locationid = dolocationid
    WHERE delivery = 'first'
        AND list_has_all(['invalid_pickup_location_id', 'invalid_dropoff_location_id'], failure_reasons)
    GROUP BY ALL
),
former AS (
    SELECT trip_key, count(*) AS row_count, [pickup_borough, pickup_zone, dropoff_borough, dropoff_zone] AS zones
    FROM valid_trips
    GROUP BY ALL
)
SELECT
    trip_key,
    CASE WHEN former.row_count IS NULL THEN 'insert' WHEN revised.row_count IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    coalesce(revised.row_count, former.row_count) AS row_count,
    pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
FROM revised
FULL JOIN former USING (trip_key)
WHERE revised.row_count IS NULL OR zones IS DISTINCT FROM [pickup_borough, pickup_zone, dropoff_borough, dropoff_zone]
