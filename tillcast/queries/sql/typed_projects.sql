SELECT repeat('0', 5 - length(loc)) || loc AS loc_num,
       try_cast(regexp_extract(shutdown, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS shutdown,
       try_cast(regexp_extract(reopen, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS reopen
FROM (SELECT *, nullif(nullif(trim(loc_num, ' '), ''), 'null') AS loc FROM reinvestment_projects)
