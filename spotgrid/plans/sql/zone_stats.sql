SELECT * EXCLUDE (request_id) FROM order_statistics WHERE call_id IS NOT NULL
