WITH changes AS (
    SELECT * FROM rate_quotes
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY rate_date ORDER BY fetched_at)
)
SELECT rate_date, (row_number() OVER in_order)::INTEGER AS version_no, rate,
       fetched_at AS known_from, lead(fetched_at) OVER in_order AS known_to
FROM changes
WINDOW in_order AS (PARTITION BY rate_date ORDER BY fetched_at)
