SELECT call_id, rate_date, rate FROM day_calendar LEFT JOIN kept_rates USING (rate_date)
