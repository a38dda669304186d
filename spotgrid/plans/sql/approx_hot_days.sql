SELECT zone, delivery_date, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM dated_points
GROUP BY zone, delivery_date
QUALIFY estimated_rows * 2500 >= total_rows
