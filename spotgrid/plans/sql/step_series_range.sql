SELECT * EXCLUDE (call_id) FROM order_ranges WHERE request_id IS NOT NULL
