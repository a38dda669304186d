SELECT call_id, timezone('Europe/Oslo', start_date::TIMESTAMP) AS start_ts,
       timezone('Europe/Oslo', end_date::TIMESTAMP) AS end_ts,
       ((epoch(end_ts) - epoch(start_ts)) / 900)::INTEGER AS slots
FROM price_calls
WHERE start_date < end_date
