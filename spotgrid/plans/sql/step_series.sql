SELECT * EXCLUDE (call_id) FROM order_steps WHERE request_id IS NOT NULL
