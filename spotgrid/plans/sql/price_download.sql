WITH wanted AS (
    SELECT DISTINCT zone,
           date_trunc('month', unnest(range(start_date, end_date, INTERVAL 1 DAY)))::DATE
               AS month_start
    FROM call_orders
), served AS (
    SELECT zone, date_trunc('month', delivery_date)::DATE AS month_start, ts, price
    FROM dated_points
    WHERE priced
    QUALIFY row_number() OVER (PARTITION BY zone, ts ORDER BY fetched_at DESC, price DESC) = 1
)
SELECT zone, month_start, if(count(ts) > 0, 'ok', 'no_data') AS outcome, count(ts) AS points,
       min(ts) AS first_ts, max(ts) AS last_ts, min(price) AS min_price, max(price) AS max_price
FROM wanted LEFT JOIN served USING (zone, month_start)
GROUP BY zone, month_start
