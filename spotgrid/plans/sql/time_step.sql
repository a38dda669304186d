SELECT call_id, step_minutes, end_ts FROM order_ranges WHERE call_id IS NOT NULL
