SELECT *, 'impossible_days' AS reason FROM conform_history
WHERE days < 0 OR days > day(last_day(month))
UNION ALL SELECT *, 'implausible_level' FROM conform_history
WHERE inflation_factor_ending <= 0 OR inflation_factor_ending > 10
UNION ALL SELECT *, 'future_month' FROM conform_history WHERE month > loaded_at
UNION ALL SELECT *, 'before_opening' FROM conform_history WHERE last_day(month) < open_date
