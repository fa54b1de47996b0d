SELECT date_forecast, month, jan1_day, month_num, leap_year, count(*) AS dropped_requests
FROM horizon_shapes ANTI JOIN horizon_days USING (loc_num, date_forecast, month)
GROUP BY ALL
