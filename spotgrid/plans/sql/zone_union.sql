SELECT request_id, token AS name FROM zone_split
UNION SELECT request_id, code FROM zone_shorthand
UNION SELECT request_id, zone FROM zone_group_expand
