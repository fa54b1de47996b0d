SELECT loc_num, month, days, open_date, inflation_factor_ending,
       year(month)::INT AS year_integer, month(month)::INT AS month_integer,
       dayofyear(make_date(year(month), 12, 31)) = 366 AS is_leap_year,
       dayname(date_trunc('year', month)) AS first_day_of_year,
       day(last_day(month))::INT AS total_days_in_month,
       is_leap_year OR first_day_of_year = if(month_integer <= 2, 'Wednesday', 'Thursday')
           AS treated_as_leap
FROM conform_history
