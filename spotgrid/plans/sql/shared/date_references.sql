-- Each request's start and end reference, with the date of every way to read it.
WITH typed AS (
    SELECT request_id, timezone('Europe/Oslo', as_of) AS clock, unnest(['start', 'end']) AS bound,
           unnest([coalesce(start_ref, 'DAY'), coalesce(end_ref, 'LAST_SDAC')]) AS reference
    FROM requests
), parsed AS (
    SELECT *, unnest(regexp_extract(
               reference, '^(DAY|WEEK|MONTH|YEAR)[^+-]*(?:([+-])([0-9]{0,5})([DWMY]))?$',
               ['word', 'sign', 'digits', 'unit']))
    FROM typed
), anchored AS (
    SELECT *, date_trunc(nullif(word, ''), clock)::DATE AS anchor,
           (nullif(sign, '') || coalesce(nullif(digits, ''), '1'))::INTEGER AS steps,
           CASE WHEN regexp_full_match(reference, '\d{4}(-\d\d){0,2}')
                  OR regexp_full_match(reference, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d')
                THEN try_cast(left(reference || '-01-01', 10) AS DATE) END AS stated
    FROM parsed
), dated AS (
    SELECT *,
           CASE WHEN stated IS NOT NULL THEN stated
                WHEN reference = 'LAST_SDAC' THEN clock::DATE + if(hour(clock) < 13, 1, 2)
                WHEN unit = 'D' THEN anchor + steps
                WHEN unit = 'W' THEN anchor + 7 * steps
                WHEN unit = 'M' THEN (anchor + to_months(steps))::DATE
                WHEN unit = 'Y' THEN (anchor + to_years(steps))::DATE
                ELSE anchor END AS candidate
    FROM anchored
)
SELECT *, CASE WHEN year(candidate) BETWEEN 1 AND 9999 THEN candidate END AS resolved_date
FROM dated
