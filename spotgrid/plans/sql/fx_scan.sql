WITH wanted AS (
    SELECT DISTINCT unnest(generate_series(year(anchor_date - 3), year(end_date))) AS fetch_year
    FROM price_calls JOIN weekend_rollback USING (call_id)
)
SELECT fetch_year::INTEGER AS fetch_year, payload_id, status, body
FROM wanted JOIN fx_payloads ON fetch_year BETWEEN year(start_date) AND year(end_date)
WHERE start_date <= end_date
