WITH days AS (
    SELECT call_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS rate_date
    FROM price_calls JOIN weekend_rollback USING (call_id, start_date)
    WHERE EXISTS (SELECT 1 FROM fx_store_upsert WHERE anchor_date - rate_date BETWEEN 0 AND 3)
)
SELECT call_id, days.rate_date, rate, observed.rate_date AS source_date
FROM days ASOF JOIN fx_store_upsert observed ON days.rate_date >= observed.rate_date
