SELECT zone, ts, price, fetched_at, min(fetched_at) OVER (PARTITION BY zone, ts) AS first_fetched_at
FROM screened_points
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY zone, ts ORDER BY fetched_at DESC, price DESC) = 1
