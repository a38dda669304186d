SELECT request_id, zone, ts, delivery_date, label, price, unit
FROM order_last_days
WHERE request_id IS NOT NULL
