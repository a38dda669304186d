WITH grid AS (
    SELECT zone, unnest(range(TIMESTAMPTZ '2024-01-01 00:00:00+01',
                              TIMESTAMPTZ '2024-01-31 00:00:00+01', INTERVAL 15 MINUTE)) AS ts
    FROM zone_groups
    WHERE group_name = 'norway'
), filled AS (
    SELECT zone, ts, last_value(price IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts) AS price
    FROM grid LEFT JOIN current_prices USING (zone, ts)
), hourly AS (
    SELECT zone, min(ts) AS ts, avg(price) AS price,
           EXISTS (SELECT 1 FROM kept_rates WHERE rate_date BETWEEN '2023-12-29' AND '2024-01-01')
               AS converted
    FROM filled
    GROUP BY zone, floor(epoch(ts) / 3600)
)
SELECT zone, ts, if(converted, price * rate / 1000, price) AS price,
       if(converted, 'NOK/kWh', 'EUR/MWh') AS unit
FROM hourly ASOF LEFT JOIN kept_rates ON timezone('Europe/Oslo', ts)::DATE >= rate_date
