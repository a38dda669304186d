SELECT zone, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts,
       15 * count(*) AS length_minutes, min(price) AS min_price, avg(price) AS mean_price
FROM (
    SELECT *, epoch(ts) / 900 - row_number() OVER (PARTITION BY zone ORDER BY ts) AS run
    FROM quarter_hours
    WHERE price < 0
)
GROUP BY zone, run
