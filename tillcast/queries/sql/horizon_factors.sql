WITH planned AS (
    SELECT loc_num, date_forecast, month, coalesce(gocf, 0) AS gocf,
           coalesce(reinvestment_factor, 0) AS reinvestment_factor,
           month < date_forecast + INTERVAL 12 MONTH AS is_visible
    FROM horizon_days LEFT JOIN conform_factors USING (loc_num, month)
)
SELECT * EXCLUDE (is_visible),
       last_value(if(is_visible, gocf, NULL) IGNORE NULLS) OVER so_far AS backtest_gocf,
       last_value(if(is_visible, reinvestment_factor, NULL) IGNORE NULLS) OVER so_far
           AS backtest_reinvestment_factor
FROM planned
WINDOW so_far AS (PARTITION BY loc_num, date_forecast ORDER BY month)
