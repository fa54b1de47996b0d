WITH starts AS (
    SELECT date_forecast AS start_date FROM conform_locations UNION SELECT DATE '2026-10-10'
), steps AS (
    SELECT *, unnest(generate_series(0, 120))::INT AS step
    FROM (SELECT *, unnest(['forecast', 'backtest']) AS scope_name FROM starts)
), rates AS (
    SELECT start_date, scope_name,
           (date_trunc('month', start_date) + to_months(step))::DATE AS month,
           if(month < DATE '2025-05-01', 1, if(scope_name = 'forecast', 1.01, 1.05222))::DOUBLE
               AS begin_rate,
           least(1.025, greatest(begin_rate, begin_rate
               + (1.025 - begin_rate) * datediff('month', DATE '2025-12-01', month) / 12))
               AS annual_rate,
           pow(annual_rate, 1 / 12) AS monthly_rate
    FROM steps
)
SELECT *, product(monthly_rate) OVER (PARTITION BY start_date, scope_name ORDER BY month)
              AS cumulative_inflation
FROM rates
