-- The periods of every request and call, in EUR/MWh.
SELECT request_id, call_id, zone, convert_to_nok, anchor_date, step_minutes,
       timezone('Europe/Oslo', ts)::DATE AS delivery_date, min(ts) AS ts,
       avg(if(resolution != 'SDAC_MTU', filled_price, published_price)) AS price_eur
FROM (
    SELECT *, if(resolution IN ('60min', '60', 'h', 'H', 'hour', 'HOUR', 'hourly'), 60, 15)
               AS step_minutes
    FROM order_grid
)
GROUP BY request_id, call_id, zone, convert_to_nok, anchor_date, step_minutes, delivery_date,
         floor(epoch(ts) / 60 / step_minutes)
