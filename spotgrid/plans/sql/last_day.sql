SELECT call_id, zone, ts, delivery_date, price, unit FROM order_last_days WHERE call_id IS NOT NULL
