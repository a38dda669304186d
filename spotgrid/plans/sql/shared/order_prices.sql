-- The periods of every request and call, converted with the kept rate table.
SELECT * EXCLUDE (rate), if(converted, price_eur * rate / 1000, price_eur) AS price,
       if(converted, 'NOK/kWh', 'EUR/MWh') AS unit, if(converted, rate, NULL) AS rate
FROM (
    SELECT periods.*, daily.rate, convert_to_nok AND anchor_date - seed.rate_date <= 3 AS converted
    FROM order_periods periods
    ASOF LEFT JOIN kept_rates seed ON anchor_date >= seed.rate_date
    ASOF LEFT JOIN kept_rates daily ON delivery_date >= daily.rate_date
)
