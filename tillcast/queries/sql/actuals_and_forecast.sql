WITH series AS (
    SELECT loc_num, month, 'actual' AS kind, days, inflation_factor_ending AS inflation_factor
    FROM newest_requests
    JOIN inflation_anchor USING (loc_num, date_forecast)
    JOIN known_actuals USING (loc_num)
    WHERE month <= reported_month
    UNION ALL
    SELECT loc_num, month, 'forecast', days, inflation_factor FROM current_forecast_merge
)
SELECT s.*, earlier.days AS days_year_before
FROM series s
LEFT JOIN series earlier
    ON earlier.loc_num = s.loc_num AND earlier.month = (s.month - INTERVAL 12 MONTH)::DATE
