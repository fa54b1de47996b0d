SELECT location_type_code, months_out, count(*) AS pairs, count(*) FILTER (miss = 0) AS exact_pairs,
       sum(miss)::BIGINT AS total_error, avg(abs(miss)) AS mean_abs_error,
       sqrt(avg(miss * miss)) AS rms_error
FROM day_errors
GROUP BY ALL
