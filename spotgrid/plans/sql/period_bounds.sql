SELECT call_id, min(ts) AS first_ts, max(ts) AS last_ts,
       min(delivery_date) AS first_date, max(delivery_date) AS last_date
FROM order_periods
WHERE call_id IS NOT NULL
GROUP BY call_id
