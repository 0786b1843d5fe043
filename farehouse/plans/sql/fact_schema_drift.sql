SELECT * EXCLUDE (delivery)
FROM wide_fact
WHERE delivery = if(
    year * 100 + month IN (SELECT source_year * 100 + source_month FROM extended_trips), 'extended', 'first'
)
