WITH RECURSIVE links AS (
    SELECT DISTINCT ON (pulocationid) pulocationid AS location_id, dolocationid AS main_destination_id
    FROM valid_trips
    WHERE pulocationid <> dolocationid
    GROUP BY pulocationid, dolocationid
    ORDER BY count(*) DESC, dolocationid
),
neighbours(here, there) AS (
    SELECT location_id, main_destination_id FROM links UNION SELECT main_destination_id, location_id FROM links
),
reachable(location_id, here) AS (
    SELECT locationid, locationid FROM zone_lookup
    UNION
    SELECT location_id, there FROM reachable JOIN neighbours USING (here)
),
members AS (
    SELECT
        location_id,
        min(here) AS group_id,
        (SELECT count(*) FROM valid_trips WHERE pulocationid = location_id) AS departures
    FROM reachable
    GROUP BY location_id
)
SELECT
    location_id,
    main_destination_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_zones,
    sum(departures) OVER (PARTITION BY group_id)::BIGINT AS group_trips
FROM members
LEFT JOIN links USING (location_id)
