SELECT zone, ts, price AS price_eur_mwh, rate_date, rate, price * rate / 1000 AS price_nok_kwh
FROM current_prices ASOF LEFT JOIN kept_rates ON delivery_date >= rate_date
