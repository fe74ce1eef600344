SELECT * FROM silver_coin_change
