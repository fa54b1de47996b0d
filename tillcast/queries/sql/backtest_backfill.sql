WITH anchors AS (
    SELECT loc_num, date_forecast,
           coalesce(own_anchor, sum(own_anchor * weight) OVER peers / sum(weight) OVER peers)
               AS anchor
    FROM weighted_anchors
    WINDOW peers AS (PARTITION BY date_forecast, concept_code)
), shifts AS (
    SELECT date_forecast,
           greatest(datediff('month', min(month), DATE '2024-12-01'), 0) AS shift_rows
    FROM horizon_days
    GROUP BY ALL
)
SELECT f.* REPLACE (
    anchor * lag(backtest_curve, shift_rows, 1) OVER request * (1 + applied_inc)
        AS inflation_factor,
    backtest_gocf AS gocf,
    backtest_reinvestment_factor AS reinvestment_factor)
FROM forecast f
JOIN price_change_inflation USING (loc_num, date_forecast, month)
JOIN horizon_factors USING (loc_num, date_forecast, month)
JOIN inflation_curve USING (date_forecast, month)
JOIN anchors USING (loc_num, date_forecast)
JOIN shifts USING (date_forecast)
WINDOW request AS (PARTITION BY loc_num, date_forecast ORDER BY month)
