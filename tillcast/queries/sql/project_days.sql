SELECT *,
       list_filter(generate_series(month, last_day(month), INTERVAL 1 DAY),
                   lambda d: d BETWEEN shutdown AND reopen AND dayname(d) <> 'Sunday') AS closed
FROM project_months
