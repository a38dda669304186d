WITH grid AS (
    SELECT zone, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM current_prices
    GROUP BY zone
)
SELECT grid.zone, grid.ts, price, source.ts AS source_ts, source.ts < grid.ts AS is_filled
FROM grid ASOF JOIN current_prices source ON grid.zone = source.zone AND grid.ts >= source.ts
