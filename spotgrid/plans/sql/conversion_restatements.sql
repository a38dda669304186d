SELECT call_id, rate_date, known.rate AS known_rate, present.rate,
       present.rate / nullif(known.rate, 0) AS factor,
       CASE WHEN known.rate IS NULL THEN 'stayed_in_eur'
            WHEN known.source_date < present.source_date THEN 'published'
            ELSE 'revised' END AS cause
FROM daily_rates present
LEFT JOIN daily_rates_as_known known USING (call_id, rate_date)
JOIN price_calls USING (call_id)
WHERE rate_date < end_date AND known.rate IS DISTINCT FROM present.rate
