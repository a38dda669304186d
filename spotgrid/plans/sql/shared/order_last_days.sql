SELECT *, strftime(timezone('Europe/Oslo', ts), '%H:%M - ')
          || strftime(timezone('Europe/Oslo', ts + to_minutes(step_minutes)), '%H:%M') AS label
FROM order_prices
QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY request_id, call_id)
