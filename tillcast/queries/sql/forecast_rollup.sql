SELECT date_forecast, year_num, location_type_code, count(DISTINCT loc_num) AS locations,
       count(*) AS location_months, sum(days)::BIGINT AS total_days,
       avg(inflation_factor) AS mean_inflation, avg(gocf) AS mean_gocf,
       avg(reinvestment_factor) AS mean_reinvestment
FROM (SELECT *, year(month)::INT AS year_num FROM forecast)
GROUP BY date_forecast, CUBE (year_num, location_type_code)
