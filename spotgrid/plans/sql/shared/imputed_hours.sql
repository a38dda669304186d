-- The hours that get an estimate from a zone's peers, with everything but the estimate itself.
WITH peers AS (
    SELECT DISTINCT own.zone, other.zone AS peer
    FROM catalog_entries own JOIN catalog_entries other USING (group_name)
    WHERE own.zone != other.zone
), peer_means AS (
    SELECT peers.zone, ts, delivery_date, avg(price) AS baseline
    FROM peers JOIN hourly_prices ON peer = hourly_prices.zone
    GROUP BY ALL
), bounds AS (
    SELECT zone, min(ts) AS first_ts, max(ts) AS last_ts FROM hourly_prices GROUP BY zone
)
SELECT zone, ts, if(price IS NULL, 'gap', 'held_out') AS kind, price AS actual, baseline
FROM peer_means JOIN bounds USING (zone) LEFT JOIN hourly_prices USING (zone, ts, delivery_date)
WHERE ts BETWEEN first_ts AND last_ts AND (price IS NULL OR day(delivery_date) IN (5, 15, 25))
