SELECT zone, delivery_date, ts AS start_ts, window_price, day_price
FROM (
    SELECT *, count(*) OVER ahead AS width, avg(price) OVER ahead AS window_price,
           avg(price) OVER (PARTITION BY zone, delivery_date) AS day_price
    FROM quarter_hours
    WINDOW ahead AS (
        PARTITION BY zone, delivery_date ORDER BY ts ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING
    )
)
WHERE width = 12
QUALIFY row_number() OVER (PARTITION BY zone, delivery_date ORDER BY round(window_price, 6), ts) = 1
