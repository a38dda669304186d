SELECT refreshed.zone, hour_ts AS ts,
       avg(earlier.price) AS old_price, avg(refreshed.price) AS new_price
FROM quarter_hours refreshed
ASOF LEFT JOIN earlier_prices earlier
    ON refreshed.zone = earlier.zone AND refreshed.delivery_date = earlier.delivery_date
   AND refreshed.ts >= earlier.ts
GROUP BY refreshed.zone, hour_ts
HAVING old_price IS NULL OR abs(new_price - old_price) > 0.000001
