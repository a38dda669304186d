SELECT request_id,
       max(resolved_date) FILTER (bound = 'start') AS start_date,
       max(resolved_date) FILTER (bound = 'end') AS end_date,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'invalid_date'
            WHEN start_date >= end_date THEN 'invalid_range' END AS error
FROM date_references
GROUP BY request_id
