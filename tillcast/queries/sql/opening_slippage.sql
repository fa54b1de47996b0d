WITH openings AS (
    SELECT loc_num, arg_max(open_date, month) AS opened
    FROM conform_history SEMI JOIN known_actuals USING (loc_num, month)
    WHERE open_date IS NOT NULL
    GROUP BY ALL
)
SELECT date_diff('month', date_forecast, open_date)::INT AS months_ahead,
       count(opened) AS openings, count(*) FILTER (opened > open_date) AS late_openings,
       avg(opened - open_date) AS mean_slip_days, max(opened - open_date)::INT AS max_slip_days,
       count(*) - count(opened) AS overdue_openings
FROM conform_locations LEFT JOIN openings USING (loc_num)
WHERE open_date > date_forecast AND (opened IS NOT NULL OR open_date < DATE '2026-09-01')
GROUP BY ALL
