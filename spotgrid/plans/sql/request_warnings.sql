WITH answered AS (
    SELECT request_id, zone, start_date, end_date, resolution, convert_to_nok, unit,
           count(price) AS priced
    FROM request_orders JOIN price_extract USING (request_id, zone)
    GROUP BY ALL
), converted_days AS (
    SELECT DISTINCT request_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM answered WHERE unit = 'NOK/kWh'
)
SELECT request_id, 'rate_carried' AS warning, day::VARCHAR AS subject, rate_date AS source_date
FROM converted_days ASOF JOIN fx_store_upsert ON day >= rate_date WHERE rate_date < day
UNION
SELECT request_id, 'stayed_in_eur', start_date::VARCHAR, NULL
FROM answered WHERE convert_to_nok AND unit = 'EUR/MWh'
UNION
SELECT request_id, 'unsupported_resolution', resolution, NULL
FROM answered JOIN resolution_alias USING (resolution) WHERE NOT supported
UNION
SELECT request_id, 'no_prices', zone, NULL FROM answered WHERE priced = 0
