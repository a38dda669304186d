SELECT request_id, zone, ts, price, unit FROM order_prices WHERE request_id IS NOT NULL
