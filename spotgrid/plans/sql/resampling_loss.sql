SELECT zone, month_start, count(DISTINCT hour_ts) AS hours,
       count(DISTINCT hour_ts) FILTER (swing > 0) AS varying_hours,
       avg(deviation) AS mean_deviation, max(swing) AS max_swing
FROM (
    SELECT *, abs(price - avg(price) OVER same_hour) AS deviation,
           max(price) OVER same_hour - min(price) OVER same_hour AS swing
    FROM quarter_hours
    WINDOW same_hour AS (PARTITION BY zone, hour_ts)
)
GROUP BY ALL
