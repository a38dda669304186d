SELECT request_id, 'no_valid_zone' AS error
FROM requests ANTI JOIN zone_intersect USING (request_id)
