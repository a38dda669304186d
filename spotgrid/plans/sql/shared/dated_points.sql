SELECT *,
       timezone('Europe/Oslo', ts)::DATE AS delivery_date,
       epoch_us(ts) % 900000000 = 0 AS on_grid,
       coalesce(isfinite(price), false) AS priced
FROM price_points
