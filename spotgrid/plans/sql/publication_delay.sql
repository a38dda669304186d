SELECT zone, date_trunc('month', delivery_date)::DATE AS month_start,
       count(*) AS priced_days, count(*) FILTER (delay > 0) AS late_days,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM (
    SELECT zone, delivery_date,
           (epoch_us(min(fetched_at))
            - epoch_us(timezone('Europe/Oslo', delivery_date - INTERVAL 11 HOUR))) / 60e6 AS delay
    FROM usable_points
    GROUP BY zone, delivery_date
)
GROUP BY ALL
