WITH rates AS (
    SELECT *,
           CASE
               WHEN months_out = 0 OR month < DATE '2025-05-01' THEN 0
               WHEN year(month) < 2026 THEN near_bp
               WHEN year(month) = 2026 THEN near_bp + (long_bp - near_bp) * month(month) / 12
               ELSE long_bp
           END / 10000 + 1 AS rate
    FROM (
        SELECT *, unnest([200, 250, 350]) AS long_bp
        FROM (SELECT *, unnest([0, 100, 200]) AS near_bp FROM inflation_curve)
    )
), curves AS (
    SELECT *, (SELECT * FROM run_shift) AS shift_rows,
           product(pow(rate, 1 / 12))
               OVER (PARTITION BY near_bp, long_bp, date_forecast ORDER BY month) AS curve
    FROM rates
), priced AS (
    SELECT near_bp, long_bp, date_forecast, month,
           days * anchor * (1 + applied_inc) * lag(curve, shift_rows, 1) OVER (
               PARTITION BY near_bp, long_bp, loc_num, date_forecast ORDER BY month) AS amount
    FROM net_days
    JOIN price_change_inflation USING (loc_num, date_forecast, month)
    JOIN inflation_impute USING (loc_num, date_forecast)
    JOIN curves USING (date_forecast, month)
)
SELECT near_bp, long_bp, date_forecast, year(month)::INT AS year_num,
       count(*) AS location_months, sum(amount) AS priced_days
FROM priced
WHERE amount IS NOT NULL
GROUP BY ALL
