SELECT call_id, zone, ts, price, fetched_at
FROM call_orders JOIN usable_points USING (zone)
WHERE delivery_date >= start_date AND delivery_date < end_date AND fetched_at <= called_at
QUALIFY row_number() OVER (PARTITION BY call_id, zone, ts ORDER BY fetched_at DESC, price DESC) = 1
