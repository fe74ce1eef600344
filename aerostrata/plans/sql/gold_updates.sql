SELECT * FROM silver_updates
