SELECT request_id, typed, token,
       CASE WHEN parts.country != '' THEN
           parts.country || '_' || coalesce(nullif(ltrim(parts.digits, '0'), ''), '0') END AS code
FROM (
    SELECT *, regexp_extract(upper(token), '^[\s\v\x85\pZ]*(NO|DK|SE)([0-9]+)[\s\v\x85\pZ]*$',
                             ['country', 'digits']) AS parts
    FROM (
        SELECT request_id, typed, unnest(string_split(item, ',')) AS token
        FROM (
            SELECT request_id, zones IS NOT NULL AS typed,
                   unnest(coalesce(zones, ['norway'])) AS item
            FROM requests
        )
    )
)
