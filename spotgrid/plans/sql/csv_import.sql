WITH files AS (
    SELECT file_id, unit, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS texts
    FROM csv_archive
), lines AS (
    SELECT file_id, unit, generate_subscripts(texts, 1)::INTEGER AS line_no,
           string_split(regexp_replace(texts[1], '\r$', ''), ';') AS header,
           string_split(regexp_replace(unnest(texts), '\r$', ''), ';') AS fields
    FROM files
    WHERE starts_with(texts[1], ';')
), cells AS (
    SELECT *, generate_subscripts(fields, 1)::INTEGER - 1 AS column_no,
           unnest(header) AS zone, unnest(fields) AS cell
    FROM lines
    WHERE len(fields) = len(header)
      AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:\d\d')
)
SELECT file_id, line_no, column_no, zone,
       try_cast(fields[1] AS TIMESTAMPTZ) AS ts, try_cast(cell AS DOUBLE) AS price, unit
FROM cells
WHERE regexp_full_match(cell, '[0-9eE.+-]+') AND ts IS NOT NULL AND isfinite(price)
