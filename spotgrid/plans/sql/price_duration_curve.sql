WITH curves AS (
    SELECT 'zone' AS scope, zone, list(price ORDER BY price DESC) AS prices
    FROM quarter_hours
    GROUP BY zone
    UNION ALL
    SELECT 'all', '', list(price ORDER BY price DESC) FROM quarter_hours HAVING count(*) > 0
)
SELECT scope, zone, unnest(range(1, 101))::INTEGER AS time_percent,
       unnest(list_select(prices, [(len(prices) * share + 99) // 100 FOR share IN range(1, 101)]))
           AS price,
       len(prices) AS slots
FROM curves
