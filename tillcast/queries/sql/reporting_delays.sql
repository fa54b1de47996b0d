SELECT loc_num, count(*) AS loads, count(DISTINCT month) AS reported_months,
       count(DISTINCT month) FILTER (least_delay >= 15) AS late_months,
       median(delay::DOUBLE) AS median_delay, max(delay)::INT AS max_delay
FROM (
    SELECT *, loaded_at::DATE - (month + INTERVAL 1 MONTH)::DATE AS delay,
           min(delay) OVER (PARTITION BY loc_num, month) AS least_delay
    FROM usable_history
)
GROUP BY loc_num
