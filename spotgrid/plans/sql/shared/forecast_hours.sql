-- The hours that get a forecast, with everything but the forecast itself.
SELECT hourly.zone, hourly.ts, hourly.price AS actual, earlier.price AS baseline
FROM hourly_prices hourly
JOIN hourly_prices earlier
    ON earlier.zone = hourly.zone AND earlier.ts = hourly.ts - INTERVAL 24 HOUR
WHERE hourly.delivery_date >= DATE '2024-03-01'
