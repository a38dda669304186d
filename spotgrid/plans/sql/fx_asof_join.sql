SELECT call_id, zone, ts, rate FROM order_prices WHERE call_id IS NOT NULL AND converted
