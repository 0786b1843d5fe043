SELECT *, count(*) OVER stratum / least(count(*) OVER stratum, 100) AS sample_weight
FROM (SELECT DISTINCT trip_id, year_month, pickup_borough AS borough, trip_distance, fare_amount FROM valid_trips)
WINDOW stratum AS (PARTITION BY year_month, borough)
QUALIFY row_number() OVER (stratum ORDER BY md5('42|' || trip_id)) <= 100
