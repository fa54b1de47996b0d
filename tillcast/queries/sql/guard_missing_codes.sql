SELECT loc_num, count(*) - count(location_type_code) AS rows_without_code, count(*) AS request_rows
FROM typed_requests
GROUP BY loc_num
HAVING rows_without_code > 0
