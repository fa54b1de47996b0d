SELECT repeat('0', 5 - length(loc)) || loc AS loc_num,
       try_cast(regexp_extract(date_forecast, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS date_forecast,
       try_cast(regexp_extract(open_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS open_date,
       try_cast(regexp_extract(close_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS close_date,
       nullif(nullif(trim(location_type_code, ' '), ''), 'null') AS location_type_code,
       nullif(nullif(trim(price_group, ' '), ''), 'null') AS price_group,
       raw.open_date AS raw_open_date
FROM (SELECT *, nullif(nullif(trim(loc_num, ' '), ''), 'null') AS loc FROM sales_days_future) raw
