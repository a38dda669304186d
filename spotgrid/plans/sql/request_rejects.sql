SELECT request_id, coalesce(dates.error, zoned.error) AS error, requests.zones, start_ref, end_ref
FROM requests
JOIN resolve_dates dates USING (request_id)
JOIN resolve_zones zoned USING (request_id)
WHERE coalesce(dates.error, zoned.error) IS NOT NULL
