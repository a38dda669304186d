SELECT zone, delivery_date + 1 AS first_date, lead(delivery_date) OVER series - 1 AS last_date,
       (last_date - delivery_date)::INTEGER AS day_count,
       price AS carried_price, lead(price) OVER series AS next_price
FROM current_prices
WINDOW series AS (PARTITION BY zone ORDER BY ts)
QUALIFY day_count > 0
