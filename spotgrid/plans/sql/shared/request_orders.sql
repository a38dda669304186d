SELECT request_id, zone, start_date, end_date, resolution, convert_to_nok
FROM requests JOIN resolve_dates USING (request_id) JOIN zone_intersect USING (request_id)
WHERE error IS NULL
