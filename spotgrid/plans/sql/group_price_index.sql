SELECT group_name, ts, count(*)::INTEGER AS priced_zones, avg(price) AS mean_price,
       max(price) - min(price) AS spread,
       min(zone) FILTER (price = lowest) AS cheapest_zone,
       min(zone) FILTER (price = highest) AS dearest_zone
FROM (
    SELECT *, min(price) OVER peers AS lowest, max(price) OVER peers AS highest
    FROM quarter_hours JOIN catalog_entries USING (zone)
    WHERE group_name IS NOT NULL
    WINDOW peers AS (PARTITION BY group_name, ts)
)
GROUP BY ALL
