SELECT call_id, ts, clock::DATE AS delivery_date,
       row_number() OVER (PARTITION BY call_id, clock::DATE ORDER BY ts)::INTEGER AS slot_no,
       count(*) OVER (PARTITION BY call_id, clock::DATE)::INTEGER AS day_slots,
       strftime(clock, '%H:%M') AS local_start,
       ((epoch(clock) - epoch(ts)) / 60)::INTEGER AS offset_minutes
FROM (
    SELECT *, timezone('Europe/Oslo', ts) AS clock
    FROM (SELECT call_id, unnest(range(start_ts, end_ts, INTERVAL 15 MINUTE)) AS ts FROM local_time)
)
