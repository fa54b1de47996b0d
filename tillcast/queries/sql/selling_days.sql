SELECT *,
       CASE
           WHEN shutdown IS NULL OR reopen IS NULL THEN 1
           WHEN reopen >= shutdown THEN len(list_filter(
               generate_series(shutdown, reopen, INTERVAL 1 DAY), lambda d: dayname(d) <> 'Sunday'))
       END::INT AS selling_days,
       (reopen - shutdown)::INT AS days_between,
       datediff('month', shutdown, reopen)::INT AS months_apart
FROM typed_projects
