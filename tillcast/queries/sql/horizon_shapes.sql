SELECT *, dayname(date_trunc('year', month)) AS jan1_day, month(month)::INT AS month_num,
       dayofyear(make_date(year(month), 12, 31)) = 366 AS leap_year
FROM forecast_horizon
