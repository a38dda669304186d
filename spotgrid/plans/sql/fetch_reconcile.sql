SELECT fetch_id, count(ts) AS point_rows,
       CASE WHEN start_date IS NOT NULL
            THEN count(*) FILTER (delivery_date < start_date OR delivery_date >= end_date)
       END AS outside_rows,
       CASE WHEN start_date IS NULL THEN 'unlogged'
            WHEN status = 200 THEN if(point_rows > 0, 'ok', 'empty')
            ELSE if(point_rows > 0, 'partial', 'failed') END AS verdict
FROM (SELECT DISTINCT * FROM price_fetches) FULL JOIN dated_points USING (fetch_id)
GROUP BY fetch_id, start_date, status
