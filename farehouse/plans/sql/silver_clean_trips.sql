SELECT * EXCLUDE (delivery) FROM silver WHERE delivery = 'first'
