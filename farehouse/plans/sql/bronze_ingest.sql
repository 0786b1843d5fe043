SELECT
    * EXCLUDE (source_year, source_month),
    source_year AS year,
    source_month AS month,
    printf('year=%04d/month=%02d', source_year, source_month) AS source_folder
FROM raw_trips
