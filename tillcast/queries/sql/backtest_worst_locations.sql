SELECT date_forecast,
       row_number() OVER (PARTITION BY date_forecast ORDER BY abs_error DESC, loc_num)::INT
           AS error_rank,
       loc_num, pairs, abs_error
FROM (
    SELECT date_forecast, loc_num, count(*) AS pairs, sum(abs(miss))::BIGINT AS abs_error
    FROM day_errors
    GROUP BY ALL
)
QUALIFY error_rank <= 20
