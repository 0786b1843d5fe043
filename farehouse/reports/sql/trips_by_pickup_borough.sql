SELECT
    pickup_borough AS borough,
    coalesce(list_position(
        ['Corvane', 'Eastmarrow', 'Brindlow', 'Harrowick', 'Tessel Isle', 'Westfield Strip', 'Unknown', 'N/A'],
        pickup_borough
    ), 9) AS borough_sort_order,
    count(*) AS trip_count
FROM valid_trips
GROUP BY pickup_borough
