SELECT call_id, rate_date AS missing_date, source_date,
       (rate_date - source_date)::INTEGER AS age_days, isodow(rate_date) > 5 AS is_weekend
FROM fx_clip
WHERE rate_date NOT IN (SELECT rate_date FROM kept_rates)
