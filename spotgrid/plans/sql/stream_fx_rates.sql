SELECT day AS rate_date, rate, rate_date AS source_date
FROM (
    SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS day
    FROM fx_store_upsert
)
ASOF JOIN fx_store_upsert observed ON day >= observed.rate_date
