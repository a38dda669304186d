SELECT rate_date, rate, fetched_at
FROM sdmx_decode JOIN fx_payloads USING (payload_id)
QUALIFY 1 = row_number()
    OVER (PARTITION BY rate_date, fetched_at ORDER BY payload_id DESC, rate DESC)
