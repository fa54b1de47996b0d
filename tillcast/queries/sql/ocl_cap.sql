SELECT h.loc_num, h.date_forecast, h.month, days_max,
       CASE WHEN location_type_code = 'OCL' THEN own.days END AS own_days,
       if(own_days < days_max, own_days, days_max) AS capped_days
FROM horizon_days h
JOIN conform_locations USING (loc_num, date_forecast)
LEFT JOIN (
    SELECT * FROM last_12_months
    QUALIFY recency = min(recency) OVER (PARTITION BY loc_num, month_num)
) own ON own.loc_num = h.loc_num AND own.month_num = month(h.month)
