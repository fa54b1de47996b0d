SELECT * FROM conform_locations
QUALIFY date_forecast = max(date_forecast) OVER (PARTITION BY loc_num)
