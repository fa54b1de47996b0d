SELECT date_forecast, price_group, year(month)::INT AS year_num,
       count(DISTINCT loc_num) AS locations,
       count(DISTINCT loc_num) FILTER (applied_inc <> 0) AS changed_locations,
       sum(days * r.inflation_factor) AS base_priced_days,
       sum(days * p.inflation_factor) AS priced_days
FROM price_change_inflation p
JOIN rolling_inflation r USING (loc_num, date_forecast, month)
JOIN net_days USING (loc_num, date_forecast, month)
JOIN conform_locations USING (loc_num, date_forecast)
WHERE date_forecast BETWEEN DATE '2024-04-02' AND DATE '2024-08-15'
  AND days IS NOT NULL AND p.inflation_factor IS NOT NULL
GROUP BY ALL
