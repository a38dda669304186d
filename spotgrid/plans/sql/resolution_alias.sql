SELECT word AS resolution,
       if(word IN ('60min', '60', 'h', 'H', 'hour', 'HOUR', 'hourly'), 60, 15) AS step_minutes,
       word != 'SDAC_MTU' AS filled,
       step_minutes = 60 OR NOT filled
           OR word IN ('15min', '15', 'q', 'Q', 'quarter', 'QUARTER', 'quarterly') AS supported,
       count(*) FILTER (typed) AS request_count, count(*) FILTER (NOT typed) AS call_count
FROM (
    SELECT coalesce(resolution, 'SDAC_MTU') AS word, true AS typed FROM requests
    UNION ALL
    SELECT coalesce(resolution, 'SDAC_MTU'), false FROM price_calls
)
GROUP BY word
