SELECT payload_id, reason IS NULL AS accepted, reason
FROM (
    SELECT payload_id,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
                WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN coalesce(json_array_length(reply, '$.data.dataSets'), 0) = 0 THEN 'no_data'
           END AS reason
    FROM (SELECT *, if(json_valid(body), body, NULL) AS reply FROM fx_payloads)
)
