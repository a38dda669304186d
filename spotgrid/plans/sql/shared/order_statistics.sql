SELECT request_id, call_id, zone, unit,
       min(delivery_date) AS first_date, max(delivery_date) AS last_date,
       count(*) AS periods, count(price) AS priced_periods,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM order_prices
GROUP BY ALL
