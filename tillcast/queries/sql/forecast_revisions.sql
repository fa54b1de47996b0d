WITH pairs AS (
    SELECT loc_num, date_forecast,
           lag(date_forecast) OVER (PARTITION BY loc_num ORDER BY date_forecast) AS previous_date
    FROM conform_locations
    QUALIFY previous_date IS NOT NULL
), older AS (
    SELECT p.loc_num, p.date_forecast, month, true AS in_older, days AS older_days,
           inflation_factor AS older_level
    FROM pairs p JOIN forecast f ON f.loc_num = p.loc_num AND f.date_forecast = previous_date
), newer AS (
    SELECT loc_num, date_forecast, month, true AS in_newer, days AS newer_days,
           inflation_factor AS newer_level
    FROM forecast
)
SELECT loc_num, date_forecast, previous_date,
       count(*) FILTER (in_older AND in_newer) AS common_months,
       count(*) FILTER (in_older IS NULL AND in_newer) AS added_months,
       count(*) FILTER (in_older AND in_newer IS NULL) AS dropped_months,
       coalesce(sum(newer_days - older_days), 0)::BIGINT AS days_change,
       avg(CASE WHEN newer_level > 0 AND older_level > 0 THEN newer_level / older_level END)
           AS inflation_ratio
FROM pairs
LEFT JOIN (SELECT * FROM older FULL JOIN newer USING (loc_num, date_forecast, month))
    USING (loc_num, date_forecast)
GROUP BY ALL
