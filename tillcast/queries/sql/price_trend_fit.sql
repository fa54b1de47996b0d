SELECT loc_num, count(*) AS month_count, exp(12 * regr_slope(y, x)) AS annual_rate,
       exp(regr_intercept(y, x)) AS fitted_factor
FROM (
    SELECT loc_num, ln(inflation_factor_ending) AS y,
           datediff('month', DATE '2026-08-01', month) AS x
    FROM known_actuals
    WHERE inflation_factor_ending > 0 AND inflation_factor_ending <= 10
)
GROUP BY loc_num
HAVING month_count >= 12
