SELECT rate_date, rate, payload_id, fetched_at,
       min(fetched_at) OVER (PARTITION BY rate_date) AS first_fetched_at
FROM sdmx_decode JOIN fx_payloads USING (payload_id)
QUALIFY 1 = row_number()
    OVER (PARTITION BY rate_date ORDER BY fetched_at DESC, payload_id DESC, rate DESC)
