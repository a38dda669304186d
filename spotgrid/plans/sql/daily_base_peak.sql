SELECT zone, delivery_date, count(*)::INTEGER AS slots,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS base_price,
       avg(price) FILTER (peak) AS peak_price, avg(price) FILTER (NOT peak) AS off_peak_price
FROM (
    SELECT *, isodow(delivery_date) <= 5 AND hour(timezone('Europe/Oslo', ts)) BETWEEN 8 AND 19
               AS peak
    FROM quarter_hours
)
GROUP BY ALL
