WITH wanted AS (
    SELECT call_id, zone, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM call_orders
), covered AS (
    SELECT zone, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM price_fetches
    WHERE status = 200
), missing AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY zone ORDER BY day)::INTEGER AS run
    FROM wanted ANTI JOIN covered USING (zone, day)
)
SELECT zone, min(day) AS start_date, max(day) + 1 AS end_date,
       count(DISTINCT day)::INTEGER AS day_count, count(DISTINCT call_id) AS calls
FROM missing
GROUP BY zone, run
