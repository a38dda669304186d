SELECT DISTINCT zone, ts, price AS price_eur_mwh, rate_date, price * rate / 1000 AS price_nok_kwh
FROM usable_points ASOF LEFT JOIN kept_rates ON delivery_date >= rate_date
