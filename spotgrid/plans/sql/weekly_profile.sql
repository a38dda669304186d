SELECT zone, isodow(delivery_date)::INTEGER AS weekday_no,
       hour(timezone('Europe/Oslo', ts))::INTEGER AS local_hour,
       count(*) AS hours, avg(price) AS mean_price, avg(price - zone_mean) AS premium
FROM (SELECT *, avg(price) OVER (PARTITION BY zone) AS zone_mean FROM hourly_prices)
GROUP BY ALL
