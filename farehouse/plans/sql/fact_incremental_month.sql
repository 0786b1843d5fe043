SELECT * EXCLUDE (delivery) FROM fact WHERE (year, month, delivery) IN (SELECT * FROM latest_delivery)
