SELECT call_id, unnest(generate_series(seed_date, end_date, INTERVAL 1 DAY))::DATE AS rate_date
FROM price_calls JOIN fx_seed_lookback USING (call_id)
