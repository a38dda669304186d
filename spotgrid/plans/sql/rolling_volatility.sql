WITH days AS (
    SELECT today.zone, today.delivery_date, today.mean_price AS price,
           today.mean_price - earlier.mean_price AS day_change
    FROM daily_prices today LEFT JOIN daily_prices earlier
        ON today.zone = earlier.zone AND today.delivery_date = earlier.delivery_date + 1
)
SELECT today.*,
       avg(past.price) FILTER (today.delivery_date - past.delivery_date < 7) AS mean_7d,
       avg(past.price) FILTER (year(today.delivery_date) = year(past.delivery_date)) AS mean_ytd,
       stddev_samp(past.day_change) FILTER (today.delivery_date - past.delivery_date < 30)
           AS volatility_30d
FROM days today
JOIN days past ON today.zone = past.zone AND today.delivery_date >= past.delivery_date
GROUP BY ALL
