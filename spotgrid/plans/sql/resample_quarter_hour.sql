SELECT call_id, zone, ts, filled_price AS price FROM order_grid WHERE call_id IS NOT NULL
