SELECT loc_num, month, CASE WHEN count(loss) = count(*) THEN max(loss) END::INT AS days_lost
FROM (
    SELECT loc_num, month, if(month_offset IN (0, month_span), len(closed), days_max) AS loss
    FROM project_days
    JOIN day_details ON jan1_day = dayname(date_trunc('year', month)) AND month_num = month(month)
        AND leap_year = (dayofyear(make_date(year(month), 12, 31)) = 366)
)
GROUP BY ALL
