SELECT request_id, name AS zone FROM zone_union WHERE name IN (SELECT zone FROM catalog_entries)
