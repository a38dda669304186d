SELECT DISTINCT * EXCLUDE (zones)
FROM (SELECT *, unnest(zones) AS zone FROM price_calls)
WHERE start_date < end_date AND zone IS NOT NULL
