-- The current prices as they stood before the batch that is merged in.
SELECT zone, ts, delivery_date, price
FROM usable_points
WHERE fetched_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY zone, ts ORDER BY fetched_at DESC, price DESC) = 1
