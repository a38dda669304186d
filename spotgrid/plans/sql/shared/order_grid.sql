-- Every quarter-hour of every request and call, with its published and its filled price.
WITH all_orders AS (
    SELECT * FROM request_orders UNION ALL BY NAME SELECT * FROM call_orders
), grid AS (
    SELECT *, start_date - greatest(isodow(start_date) - 5, 0)::INTEGER AS anchor_date,
           unnest(range(timezone('Europe/Oslo', start_date::TIMESTAMP),
                        timezone('Europe/Oslo', end_date::TIMESTAMP), INTERVAL 15 MINUTE)) AS ts
    FROM all_orders
)
SELECT grid.*, price AS published_price,
       last_value(price IGNORE NULLS) OVER (PARTITION BY request_id, call_id, zone ORDER BY ts)
           AS filled_price
FROM grid LEFT JOIN current_prices USING (zone, ts)
