SELECT zone, ts, price, fetched_at, count(*) OVER (PARTITION BY zone, ts) AS copies,
       date_trunc('month', delivery_date)::DATE AS month_start
FROM screened_points
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY zone, ts ORDER BY fetched_at DESC, price DESC) = 1
