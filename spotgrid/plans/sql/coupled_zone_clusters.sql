WITH RECURSIVE curves AS (
    SELECT zone, delivery_date, list((ts, price) ORDER BY ts) AS curve
    FROM current_prices
    GROUP BY ALL
), linked AS (
    SELECT a.zone, b.zone AS other
    FROM curves a JOIN curves b USING (delivery_date, curve)
    WHERE a.zone != b.zone
    GROUP BY ALL
    HAVING count(*) >= 5
), reached AS (
    SELECT zone, zone AS other FROM curves
    UNION
    SELECT reached.zone, linked.other FROM reached JOIN linked ON reached.other = linked.zone
)
SELECT zone, min(other) AS cluster_zone, count(*) AS cluster_size,
       (SELECT count(*) FROM linked WHERE zone = reached.zone) AS links
FROM reached
GROUP BY zone
