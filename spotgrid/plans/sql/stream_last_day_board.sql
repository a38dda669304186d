SELECT * FROM daily_prices QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY zone)
