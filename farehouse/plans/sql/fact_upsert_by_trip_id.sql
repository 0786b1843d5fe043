WITH batch AS (
    SELECT * EXCLUDE (delivery) FROM fact WHERE delivery = 'reissue'
)
(SELECT DISTINCT ON (trip_id) * FROM batch ORDER BY ALL NULLS FIRST)
UNION ALL
SELECT * EXCLUDE (delivery) FROM fact WHERE delivery = 'first' AND trip_id NOT IN (SELECT trip_id FROM batch)
