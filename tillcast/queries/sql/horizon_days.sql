SELECT loc_num, date_forecast, month, year_ref, days_max
FROM horizon_shapes JOIN day_details USING (jan1_day, month_num, leap_year)
