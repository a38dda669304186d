SELECT zone, ts, price, median_price, mad, (price - median_price) / mad AS score
FROM hourly_prices JOIN (
    SELECT zone, month_start, median(price) AS median_price, mad(price) AS mad
    FROM hourly_prices
    GROUP BY ALL
) USING (zone, month_start)
WHERE mad >= 0.000001 AND round(abs(score), 6) > 7
