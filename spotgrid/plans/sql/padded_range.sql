SELECT call_id, unit, range_low, range_high FROM order_ranges WHERE call_id IS NOT NULL
