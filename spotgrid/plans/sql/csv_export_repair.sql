WITH lines AS (
    SELECT request_id, ts, list(zone ORDER BY zone) AS zones,
           row_number() OVER (PARTITION BY request_id ORDER BY ts) AS line_no
    FROM day_ahead_prices
    WHERE request_id IN (SELECT request_id FROM requests WHERE save_csv)
    GROUP BY request_id, ts
)
SELECT request_id, min(line_no) AS first_line, count(*) AS lines,
       min(ts) AS first_ts, max(ts) AS last_ts, zones
FROM lines
GROUP BY request_id, zones, (line_no - 1) // (366 * 96)
