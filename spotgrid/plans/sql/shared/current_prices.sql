SELECT zone, ts, delivery_date, price, fetched_at
FROM usable_points
QUALIFY row_number() OVER (PARTITION BY zone, ts ORDER BY fetched_at DESC, price DESC) = 1
