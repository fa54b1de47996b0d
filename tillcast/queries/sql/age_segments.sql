SELECT date_forecast, month, age_group, count(*) AS locations,
       count(*) FILTER (age = 0) AS openings, sum(days)::BIGINT AS total_days,
       count(*) / sum(count(*)) OVER (PARTITION BY date_forecast, month) AS fleet_share
FROM net_days JOIN age_bins USING (loc_num, date_forecast, month)
GROUP BY date_forecast, month, age_group
