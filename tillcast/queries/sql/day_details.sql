WITH observed AS (
    SELECT jan1_day, month_num, leap_year, month AS year_ref, median(days::DOUBLE) AS typical
    FROM known_actuals
    GROUP BY jan1_day, month_num, leap_year, month
    QUALIFY month = max(month) OVER (PARTITION BY jan1_day, month_num, leap_year)
), derived AS (
    SELECT 'Wednesday' AS jan1_day, month_num, true AS leap_year, year_ref,
           typical + (month_num = 2)::INT AS typical
    FROM observed o
    WHERE NOT o.leap_year AND o.jan1_day = if(month_num <= 2, 'Wednesday', 'Thursday')
)
SELECT jan1_day, month_num, leap_year, year_ref, trunc(typical)::INT AS days_max, synthetic
FROM (
    SELECT *, false AS synthetic FROM observed
    UNION ALL
    SELECT *, true FROM derived ANTI JOIN observed USING (jan1_day, month_num, leap_year)
)
