SELECT zone, ts, price, slots, points FROM hourly_prices
