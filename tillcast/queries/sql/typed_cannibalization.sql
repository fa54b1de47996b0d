SELECT repeat('0', 5 - length(loc)) || loc AS loc_num,
       date_trunc('month', day)::DATE AS month,
       CASE WHEN isfinite(gocf) THEN gocf END AS gocf
FROM (
    SELECT *, nullif(nullif(trim(loc_num, ' '), ''), 'null') AS loc,
           try_cast(regexp_extract(month, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS day
    FROM cannibalization
)
