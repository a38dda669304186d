SELECT call_id, zone, ts, price, unit FROM order_prices WHERE call_id IS NOT NULL
