SELECT loc_num, date_forecast, location_type_code, months_out, n.days - a.days AS miss
FROM net_days n
JOIN forecast_horizon USING (loc_num, date_forecast, month)
JOIN known_actuals a USING (loc_num, month)
WHERE n.days IS NOT NULL AND a.days BETWEEN 0 AND 31
