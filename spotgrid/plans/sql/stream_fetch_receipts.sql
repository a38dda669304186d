SELECT fetch_id, entries.zone, count(*) AS point_rows, count(*) FILTER (NOT priced) AS blank_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM price_fetches) entries JOIN dated_points USING (fetch_id)
WHERE status = 200 AND delivery_date >= start_date AND delivery_date < end_date
GROUP BY ALL
