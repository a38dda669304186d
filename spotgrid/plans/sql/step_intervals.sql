SELECT zone, min(ts) AS valid_from, max(ts) + INTERVAL 15 MINUTE AS valid_to, price
FROM (
    SELECT *, epoch(ts) / 900 - row_number() OVER (PARTITION BY zone, price ORDER BY ts) AS run
    FROM quarter_hours
)
GROUP BY zone, price, run
