SELECT request_id, coalesce(list(zone ORDER BY zone) FILTER (zone IS NOT NULL), []) AS zones,
       CASE WHEN count(zone) = 0 THEN 'no_valid_zone' END AS error
FROM requests LEFT JOIN zone_intersect USING (request_id)
GROUP BY request_id
