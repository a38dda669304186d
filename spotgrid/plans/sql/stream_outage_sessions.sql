WITH failed AS (
    SELECT DISTINCT * FROM price_fetches WHERE status IS NULL OR status NOT IN (200, 404)
), openings AS (
    SELECT zone, fetched_at AS first_at
    FROM failed
    QUALIFY coalesce(
        lag(fetched_at) OVER (PARTITION BY zone ORDER BY fetched_at)
            < fetched_at - INTERVAL 30 MINUTE,
        true)
)
SELECT failed.zone, first_at, max(fetched_at) AS last_at,
       count(*) AS failures, count(*) FILTER (status = 401) AS auth_failures
FROM failed ASOF JOIN openings ON failed.zone = openings.zone AND fetched_at >= first_at
GROUP BY ALL
