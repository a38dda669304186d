SELECT zone, month_start,
       row_number() OVER (PARTITION BY zone, month_start ORDER BY round(price, 6) DESC, ts)::INTEGER
           AS place,
       ts, price
FROM hourly_prices
QUALIFY place <= 10
