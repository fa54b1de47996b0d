SELECT loc_num, date_forecast, if(inflation_factor IS NULL, 'missing', 'too_high') AS reason,
       count(*) AS bad_months, min(month) AS first_month, max(inflation_factor) AS max_factor,
       anchor, imputed
FROM price_change_inflation JOIN inflation_impute USING (loc_num, date_forecast)
WHERE inflation_factor IS NULL OR inflation_factor > 10
GROUP BY ALL
