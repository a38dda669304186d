WITH pairs AS (
    SELECT DISTINCT a.zone AS zone_a, b.zone AS zone_b
    FROM catalog_entries a JOIN catalog_entries b USING (group_name)
    WHERE a.zone < b.zone
), first_prices AS MATERIALIZED (
    SELECT zone_a, zone_b, ts, price FROM pairs JOIN quarter_hours ON zone = zone_a
)
SELECT zone_a, zone_b, month_start, count(*) AS slots,
       count(*) FILTER (a.price = b.price) AS equal_slots,
       avg(a.price - b.price) AS mean_spread, max(abs(a.price - b.price)) AS max_abs_spread,
       CASE WHEN min(a.price) < max(a.price) AND min(b.price) < max(b.price)
            THEN corr(a.price, b.price) END AS correlation
FROM first_prices a JOIN quarter_hours b ON b.zone = zone_b AND b.ts = a.ts
GROUP BY ALL
