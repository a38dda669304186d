SELECT token, kind, CASE kind WHEN 'zone' THEN token WHEN 'shorthand' THEN code END AS zone,
       count(DISTINCT request_id) AS request_count
FROM (
    SELECT *,
           CASE WHEN token IN (SELECT zone FROM catalog_entries) THEN 'zone'
                WHEN token = 'all' OR token IN (SELECT group_name FROM zone_catalog) THEN 'group'
                WHEN code IN (SELECT zone FROM catalog_entries) THEN 'shorthand'
                ELSE 'dropped' END AS kind
    FROM zone_tokens
    WHERE typed
)
GROUP BY ALL
