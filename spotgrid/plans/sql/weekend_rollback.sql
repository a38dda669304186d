SELECT call_id, start_date, start_date - greatest(isodow(start_date) - 5, 0)::INTEGER AS anchor_date
FROM price_calls
WHERE convert_to_nok AND start_date < end_date
