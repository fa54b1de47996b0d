SELECT repeat('0', 5 - length(loc)) || loc AS loc_num, CASE WHEN isfinite(inc) THEN inc END AS inc
FROM (SELECT *, nullif(nullif(trim(loc_num, ' '), ''), 'null') AS loc FROM price_changes)
