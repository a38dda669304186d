SELECT request_id,
       dense_rank() OVER (PARTITION BY request_id ORDER BY ts)::INTEGER AS line_no,
       dense_rank() OVER (PARTITION BY request_id ORDER BY zone)::INTEGER AS column_no,
       printf('%s+%02d:00', strftime(timezone('Europe/Oslo', ts), '%Y-%m-%d %H:%M:%S'),
              ((epoch(timezone('Europe/Oslo', ts)) - epoch(ts)) / 3600)::INTEGER) AS time_text,
       zone, price
FROM day_ahead_prices
WHERE request_id IN (SELECT request_id FROM requests WHERE save_csv)
