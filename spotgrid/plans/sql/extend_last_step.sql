SELECT call_id, zone, ts, price, unit FROM order_steps WHERE call_id IS NOT NULL
