SELECT
    locationid AS location_id,
    nullif(borough, '') AS borough,
    nullif(zone_name, '') AS zone_name,
    nullif(service_zone, '') AS service_zone,
    coalesce(list_position(
        ['Corvane', 'Eastmarrow', 'Brindlow', 'Harrowick', 'Tessel Isle', 'Westfield Strip', 'Unknown', 'N/A'], borough
    ), 9) AS borough_sort_order
FROM zone_lookup
