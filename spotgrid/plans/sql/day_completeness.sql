SELECT zone, delivery_date, count(*) AS raw_rows,
       count(*) FILTER (NOT on_grid) AS off_grid_rows, count(*) FILTER (NOT priced) AS blank_rows,
       count(DISTINCT ts) FILTER (on_grid AND priced)::INTEGER AS points,
       coalesce(max(slots), 0) AS priced_slots,
       ((epoch(timezone('Europe/Oslo', (delivery_date + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Oslo', delivery_date::TIMESTAMP))) / 900)::INTEGER AS day_slots,
       priced_slots = day_slots AS complete
FROM dated_points LEFT JOIN daily_prices USING (zone, delivery_date)
GROUP BY zone, delivery_date
