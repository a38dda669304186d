SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY zone)::INTEGER AS column_no,
       zone
FROM zone_intersect
