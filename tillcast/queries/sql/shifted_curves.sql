SELECT loc_num, date_forecast, month, anchor, shift_rows,
       lag(live_curve, shift_rows, 1) OVER request AS shifted_curve,
       lag(backtest_curve, shift_rows, 1) OVER request AS shifted_backtest_curve
FROM (SELECT *, (SELECT * FROM run_shift) AS shift_rows FROM horizon_days)
JOIN inflation_curve USING (date_forecast, month)
JOIN inflation_impute USING (loc_num, date_forecast)
WINDOW request AS (PARTITION BY loc_num, date_forecast ORDER BY month)
