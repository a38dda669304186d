SELECT file_id, zone, count(*) FILTER (gap <= 0.001) AS matching,
       count(*) FILTER (gap > 0.001) AS differing, count(*) FILTER (gap IS NULL) AS unknown_cells,
       min(ts) FILTER (gap > 0.001) AS first_differing_ts
FROM (
    SELECT file_id, zone, ts,
           least(abs(cells.price - quarters.price), abs(cells.price - hourly.price)) AS gap
    FROM csv_import cells
    LEFT JOIN quarter_hours AS quarters USING (zone, ts)
    LEFT JOIN hourly_prices hourly USING (zone, ts)
    WHERE unit = 'EUR/MWh'
)
GROUP BY ALL
