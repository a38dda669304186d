SELECT zone, ts, price, slots FROM hourly_prices
