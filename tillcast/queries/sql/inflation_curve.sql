WITH rates AS (
    SELECT DISTINCT date_forecast, month,
           datediff('month', date_forecast, month)::INT + 1 AS months_out,
           months_out = 0 OR month < DATE '2025-05-01' AS is_flat,
           CASE
               WHEN year(month) < 2026 THEN 1.01
               WHEN year(month) = 2026 THEN 1.01 + 0.00125 * month(month)
               ELSE 1.025
           END::DOUBLE AS live_rate
    FROM horizon_days
)
SELECT date_forecast, month, months_out,
       product(if(is_flat, 1, pow(live_rate, 1 / 12))) OVER so_far AS live_curve,
       product(if(is_flat, 1, pow(1.025, 1 / 12))) OVER so_far AS backtest_curve
FROM rates
WINDOW so_far AS (PARTITION BY date_forecast ORDER BY month)
