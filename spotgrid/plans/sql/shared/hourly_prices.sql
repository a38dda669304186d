SELECT zone, delivery_date, month_start, hour_ts AS ts, avg(price) AS price,
       count(*)::INTEGER AS slots, count(*) FILTER (published)::INTEGER AS points
FROM quarter_hours
GROUP BY zone, delivery_date, month_start, hour_ts
