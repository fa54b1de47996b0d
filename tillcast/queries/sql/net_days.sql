SELECT loc_num, date_forecast, month, capped_days,
       coalesce(lost.days_lost, 0) AS project_cut,
       if(month = month_open, days_before_open - 1, 0) AS opening_cut,
       if(month = month_close, days_after_close, 0) AS closing_cut,
       CASE WHEN capped_days IS NOT NULL
           THEN greatest(capped_days::BIGINT - project_cut - opening_cut - closing_cut, 0)::INT
       END AS days
FROM ocl_cap
JOIN location_enrich USING (loc_num, date_forecast)
LEFT JOIN days_lost lost USING (loc_num, month)
