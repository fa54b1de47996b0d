SELECT repeat('0', 5 - length(loc)) || loc AS loc_num,
       date_trunc('month', day)::DATE AS month,
       days,
       try_cast(regexp_extract(open_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS open_date,
       CASE WHEN isfinite(inflation_factor_ending) THEN inflation_factor_ending END
           AS inflation_factor_ending,
       loaded_at
FROM (
    SELECT *, nullif(nullif(trim(loc_num, ' '), ''), 'null') AS loc,
           try_cast(regexp_extract(month, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS day
    FROM sales_monthly
)
