SELECT * FROM run_prices
