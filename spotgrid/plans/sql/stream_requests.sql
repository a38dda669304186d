SELECT request_id, NULL::VARCHAR AS error, count(*) AS row_count, count(price) AS priced_rows, unit,
       avg(price) AS mean_price
FROM day_ahead_prices
GROUP BY request_id, unit
UNION ALL
SELECT request_id, error, 0, 0, NULL, NULL FROM request_rejects
