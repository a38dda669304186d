SELECT zone, ts, if(priced, price, NULL) AS price, fetch_id, fetched_at, reason
FROM screened_points
WHERE reason IS NOT NULL
