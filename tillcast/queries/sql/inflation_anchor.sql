SELECT r.loc_num, date_forecast, reported_month, inflation_factor_ending AS own_anchor
FROM (
    SELECT *, (date_trunc('month', date_forecast)
               - to_months(if(day(date_forecast) >= 16, 1, 2)))::DATE AS reported_month
    FROM conform_locations
) r
LEFT JOIN conform_history h ON h.loc_num = r.loc_num AND h.month = reported_month
