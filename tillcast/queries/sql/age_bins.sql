SELECT loc_num, date_forecast, month, age, tenths / 10 AS age_years,
       CASE
           WHEN age_years < 1 THEN '<1'
           WHEN age_years < 5 THEN '1-5'
           WHEN age_years < 10 THEN '5-10'
           WHEN age_years < 15 THEN '10-15'
           WHEN age_years < 20 THEN '15-20'
           WHEN age_years < 30 THEN '20-30'
           WHEN age_years < 50 THEN '30-50'
           WHEN age_years < 100 THEN '50+'
       END AS age_group
FROM (
    SELECT *, datediff('month', open_date, month)::INT AS age,
           age * 10 // 12 AS whole, age * 10 % 12 AS rest,
           whole + (rest > 6 OR rest = 6 AND whole % 2 = 1)::INT AS tenths
    FROM forecast_horizon JOIN conform_locations USING (loc_num, date_forecast)
)
