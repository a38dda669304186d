SELECT request_id, call_id, unit, min(ts) AS first_ts, max(ts) AS last_ts,
       ((epoch(last_ts) - epoch(first_ts)) / 60 / (count(DISTINCT ts) - 1))::INTEGER
           AS step_minutes,
       max(ts + to_minutes(order_prices.step_minutes)) AS end_ts,
       min(price) AS min_price, max(price) AS max_price,
       if(min_price IS NULL, NULL, least(0, min_price - 0.02 * abs(min_price))) AS range_low,
       max_price + 0.02 * abs(max_price) AS range_high
FROM order_prices
GROUP BY request_id, call_id, unit
