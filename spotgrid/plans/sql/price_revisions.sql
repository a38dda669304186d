WITH downloads AS (
    SELECT zone, ts, fetched_at, max(price) AS price FROM usable_points GROUP BY ALL
), changes AS (
    SELECT * FROM downloads
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY zone, ts ORDER BY fetched_at)
)
SELECT zone, ts, row_number() OVER history::INTEGER AS version_no, price,
       fetched_at AS known_from, lead(fetched_at) OVER history AS known_to
FROM changes
WINDOW history AS (PARTITION BY zone, ts ORDER BY fetched_at)
