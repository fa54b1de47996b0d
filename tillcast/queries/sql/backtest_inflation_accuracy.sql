SELECT date_forecast, months_out, count(*) AS pairs, avg(ratio) AS mean_ratio,
       median(ratio) AS median_ratio, avg(abs(ratio - 1)) AS mean_abs_deviation
FROM (
    SELECT date_forecast, datediff('month', date_forecast, month)::INT + 1 AS months_out,
           inflation_factor / inflation_factor_ending AS ratio
    FROM backtest_backfill JOIN known_actuals USING (loc_num, month)
    WHERE inflation_factor > 0 AND inflation_factor <= 10
      AND inflation_factor_ending > 0 AND inflation_factor_ending <= 10
)
GROUP BY ALL
