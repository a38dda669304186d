SELECT call_id, rate_date, last_value(aligned.rate IGNORE NULLS) OVER so_far AS rate,
       max(rate_date) FILTER (aligned.rate IS NOT NULL) OVER so_far AS source_date
FROM fx_calendar_align aligned
WINDOW so_far AS (PARTITION BY call_id ORDER BY rate_date)
