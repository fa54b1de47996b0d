SELECT loc_num, month, count(*) AS projects, max(len(closed))::INT AS longest_days,
       list_unique(flatten(list(closed)))::INT AS covered_days,
       covered_days - longest_days AS understated_days
FROM project_days
GROUP BY loc_num, month
HAVING projects >= 2
