WITH months AS (
    SELECT month, jan1_day, month_num, leap_year, trunc(median(days::DOUBLE))::INT AS days_max
    FROM known_actuals
    GROUP BY ALL
), predictions AS (
    SELECT later.month, earlier.month AS year_ref, earlier.days_max,
           len(list_filter(generate_series(later.month, last_day(later.month), INTERVAL 1 DAY),
                           lambda d: dayname(d) <> 'Sunday')) AS plain_days
    FROM months later ASOF JOIN months earlier
        ON later.jan1_day = earlier.jan1_day AND later.month_num = earlier.month_num
        AND later.leap_year = earlier.leap_year AND later.month > earlier.month
)
SELECT month, year_ref, days_max, count(*) AS locations,
       avg(abs(days_max - days)) AS analogue_error, avg(abs(plain_days - days)) AS plain_error
FROM predictions JOIN known_actuals USING (month)
WHERE days BETWEEN 0 AND 31 AND days_max BETWEEN 0 AND 31
GROUP BY ALL
