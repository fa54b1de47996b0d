SELECT loc_num, month, days, inflation_factor_ending,
       first_day_of_year AS jan1_day, month_integer AS month_num, is_leap_year AS leap_year
FROM date_enrich
WHERE month + INTERVAL 1 MONTH + INTERVAL 15 DAY <= DATE '2026-10-10'
