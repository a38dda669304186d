SELECT call_id, start_date, end_date,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'invalid_date'
            WHEN start_date >= end_date THEN 'invalid_range' END AS error
FROM price_calls
