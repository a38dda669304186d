WITH days AS (
    SELECT zone, delivery_date, count(*) AS points,
           if(bool_or(epoch(ts) % 3600 != 0), 15, 60) AS step_minutes
    FROM current_prices
    GROUP BY zone, delivery_date
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY zone ORDER BY delivery_date)
              - row_number() OVER (PARTITION BY zone, step_minutes ORDER BY delivery_date) AS run
    FROM days
)
SELECT zone, min(delivery_date) AS first_date, max(delivery_date) AS last_date, step_minutes,
       count(*) AS priced_days, sum(points)::BIGINT AS points
FROM runs
GROUP BY zone, step_minutes, run
