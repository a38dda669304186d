SELECT call_id, count(*) - count(known.price) AS added_points, count(known.price) AS changed_points,
       min(ts) AS first_ts, max(abs(latest.price - known.price)) AS max_change
FROM call_orders
JOIN current_prices latest USING (zone)
LEFT JOIN prices_as_known known USING (call_id, zone, ts)
WHERE delivery_date >= start_date AND delivery_date < end_date
  AND known.price IS DISTINCT FROM latest.price
GROUP BY call_id
