SELECT group_name, zone FROM zone_groups
UNION
SELECT group_name, zone FROM extra_zones
