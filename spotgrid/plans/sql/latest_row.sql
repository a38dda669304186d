WITH bounds AS (
    SELECT zone, min(ts) AS first_ts, max(ts) AS last_ts,
           min(delivery_date) AS first_date, max(delivery_date) AS last_date,
           max(ts) FILTER (priced) AS last_priced_ts
    FROM dated_points
    WHERE on_grid
    GROUP BY zone
)
SELECT bounds.* EXCLUDE (last_priced_ts), price AS last_price, last_priced_ts
FROM bounds LEFT JOIN current_prices ON current_prices.zone = bounds.zone AND ts = last_ts
