-- Every priced quarter-hour: a price holds until the next one or local midnight.
SELECT zone, delivery_date, date_trunc('month', delivery_date)::DATE AS month_start, price,
       to_timestamp(second) AS ts, to_timestamp(second // 3600 * 3600) AS hour_ts,
       second = first_second AS published
FROM (
    SELECT *, unnest(range(first_second, end_second, 900)) AS second
    FROM (
        SELECT *, epoch(ts)::BIGINT AS first_second,
               epoch(coalesce(lead(ts) OVER (PARTITION BY zone, delivery_date ORDER BY ts),
                              timezone('Europe/Oslo', (delivery_date + 1)::TIMESTAMP)))::BIGINT
                   AS end_second
        FROM current_prices
    )
)
