SELECT loc_num, date_forecast, month, year_ref FROM horizon_days WHERE days_max IS NULL
