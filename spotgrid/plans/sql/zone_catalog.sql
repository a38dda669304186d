SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size
FROM (SELECT * FROM catalog_entries UNION SELECT 'all', zone FROM zone_groups)
WHERE group_name IS NOT NULL
