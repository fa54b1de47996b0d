SELECT date_forecast, year(month)::INT AS year_num,
       sum(days_max)::BIGINT AS analogue_days,
       sum(days_max - capped_days::BIGINT)::BIGINT AS cap_days,
       sum(project_cut)::BIGINT AS project_days,
       sum(opening_cut)::BIGINT AS opening_days,
       sum(closing_cut)::BIGINT AS closing_days,
       sum(greatest(project_cut + opening_cut + closing_cut - capped_days::BIGINT, 0))::BIGINT
           AS floor_days,
       sum(days)::BIGINT AS total_days
FROM net_days JOIN horizon_days USING (loc_num, date_forecast, month)
WHERE days IS NOT NULL
GROUP BY ALL
