SELECT *,
       CASE WHEN zone NOT IN (SELECT zone FROM catalog_entries) THEN 'unknown_zone'
            WHEN NOT on_grid THEN 'off_grid'
            WHEN NOT priced THEN 'no_price' END AS reason
FROM dated_points
