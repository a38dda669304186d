SELECT request_id, zone, ts, if(converted, price_eur * rate / 1000, price_eur) AS price,
       if(converted, 'NOK/kWh', 'EUR/MWh') AS unit, if(converted, rate, NULL) AS rate
FROM (
    SELECT periods.*, daily.rate, convert_to_nok AND anchor_date - seed.rate_date <= 3 AS converted
    FROM order_periods periods
    ASOF LEFT JOIN fx_store_upsert seed ON anchor_date >= seed.rate_date
    ASOF LEFT JOIN fx_store_upsert daily ON delivery_date >= daily.rate_date
)
WHERE request_id IS NOT NULL
