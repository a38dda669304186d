SELECT zone, ts, merged.price, fetched_at, earlier.price AS previous_price,
       CASE WHEN earlier.price IS NULL THEN 'inserted'
            WHEN earlier.price != merged.price THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM current_prices merged LEFT JOIN earlier_prices earlier USING (zone, ts)
