SELECT request_id, call_id, zone, ts, lead(ts) OVER series AS valid_to,
       last_value(price IGNORE NULLS) OVER series AS price, unit
FROM (
    SELECT request_id, call_id, zone, unit, ts, price FROM order_prices
    UNION ALL
    SELECT request_id, call_id, zone, unit, max(ts + to_minutes(step_minutes)), NULL
    FROM order_prices
    GROUP BY request_id, call_id, zone, unit
)
WINDOW series AS (PARTITION BY request_id, call_id, zone ORDER BY ts)
