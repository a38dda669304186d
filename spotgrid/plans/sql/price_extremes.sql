SELECT call_id, unit, min_price, max_price FROM order_ranges WHERE call_id IS NOT NULL
