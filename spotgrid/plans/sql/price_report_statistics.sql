SELECT * EXCLUDE (call_id) FROM order_statistics WHERE request_id IS NOT NULL
