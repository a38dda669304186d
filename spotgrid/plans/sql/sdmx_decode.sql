WITH replies AS (
    SELECT payload_id,
           reply -> '$.data.dataSets[0].series."0:0:0:0".observations' AS observations,
           reply -> '$.data.structure.dimensions.observation[0].values[*]' AS periods
    FROM (SELECT *, if(json_valid(body), body, NULL) AS reply FROM fx_payloads)
    WHERE status = 200
), entries AS (
    SELECT payload_id, unnest(json_keys(observations)) AS key,
           unnest(observations -> '$.*') ->> '$[0]' AS rate_text
    FROM replies
), dates AS (
    SELECT payload_id, unnest(range(len(periods)))::INTEGER AS obs_index,
           unnest(periods) ->> '$.name' AS date_text
    FROM replies
)
SELECT entries.payload_id, obs_index,
       try_cast(date_text AS DATE) AS rate_date, try_cast(rate_text AS DOUBLE) AS rate
FROM entries JOIN dates ON entries.payload_id = dates.payload_id AND key = obs_index::VARCHAR
WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND rate_date IS NOT NULL AND isfinite(rate)
