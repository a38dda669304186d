SELECT DISTINCT request_id, token, zone FROM zone_tokens JOIN zone_catalog ON token = group_name
