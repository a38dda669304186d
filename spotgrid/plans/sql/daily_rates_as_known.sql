WITH calls AS (
    SELECT call_id, start_date, end_date, anchor_date, called_at
    FROM price_calls JOIN weekend_rollback USING (call_id, start_date)
), known AS (
    SELECT call_id, anchor_date, rate, rate_date AS source_date
    FROM calls JOIN fx_revisions ON rate_date BETWEEN anchor_date - 3 AND end_date
    WHERE known_from <= called_at AND coalesce(called_at < known_to, true)
), days AS (
    SELECT call_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS rate_date
    FROM calls
    WHERE call_id IN (SELECT call_id FROM known WHERE source_date <= anchor_date)
)
SELECT days.call_id, rate_date, rate, source_date
FROM days ASOF JOIN known ON days.call_id = known.call_id AND rate_date >= source_date
