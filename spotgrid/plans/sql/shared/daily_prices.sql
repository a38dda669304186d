SELECT zone, delivery_date, count(*)::INTEGER AS slots,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM quarter_hours
GROUP BY ALL
