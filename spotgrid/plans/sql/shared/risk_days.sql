-- The days that get a risk of negative prices, with what happened on them.
SELECT today.zone, today.delivery_date, today.min_price < 0 AS was_negative
FROM daily_prices today
JOIN daily_prices earlier
    ON earlier.zone = today.zone AND earlier.delivery_date = today.delivery_date - 1
WHERE today.delivery_date >= DATE '2024-03-01'
