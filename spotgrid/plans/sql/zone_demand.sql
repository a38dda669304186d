WITH asked AS (
    SELECT zone, day, count(*) AS askers
    FROM (
        SELECT zone, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
        FROM request_orders
    )
    GROUP BY ALL
)
SELECT zone, (SELECT count(*) FROM request_orders WHERE zone = asked.zone) AS request_count,
       sum(askers)::BIGINT AS asked_days, count(*) AS distinct_days,
       first(day ORDER BY askers DESC, day) AS busiest_date, max(askers) AS busiest_requests
FROM asked
GROUP BY zone
