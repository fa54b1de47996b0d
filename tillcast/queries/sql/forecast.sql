SELECT loc_num, month, date_forecast, days, inflation_factor, age,
       location_type_code AS concept_code, location_type_code, gocf, reinvestment_factor,
       age_years, age_group
FROM net_days
JOIN price_change_inflation USING (loc_num, date_forecast, month)
JOIN horizon_factors USING (loc_num, date_forecast, month)
JOIN age_bins USING (loc_num, date_forecast, month)
JOIN conform_locations USING (loc_num, date_forecast)
