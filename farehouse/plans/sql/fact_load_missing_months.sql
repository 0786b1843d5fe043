SELECT source_year, source_month, valid_rows AS fact_rows, valid_revenue AS fact_revenue, delivery = 'first' AS newly_loaded
FROM month_counts
WHERE valid_rows > 0 AND delivery <> 'extended'
QUALIFY row_number() OVER (PARTITION BY source_year, source_month ORDER BY newly_loaded) = 1
