SELECT * EXCLUDE (delivery) FROM silver WHERE (year, month, delivery) IN (SELECT * FROM latest_delivery)
