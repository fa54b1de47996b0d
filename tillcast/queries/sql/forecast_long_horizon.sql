SELECT loc_num, date_forecast, year(month)::INT AS year_num, count(*) AS month_count,
       sum(days)::BIGINT AS total_days,
       arg_max_null(inflation_factor, month) AS last_inflation_factor,
       arg_max_null(age_group, month) AS last_age_group
FROM forecast
GROUP BY ALL
