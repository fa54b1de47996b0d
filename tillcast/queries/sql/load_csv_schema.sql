WITH split AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
               lambda field: nullif(nullif(
                   trim(regexp_replace(field, '^ *"(.*)" *$', '\1'), ' '), ''), 'null')
           ) AS f,
           regexp_full_match(line_text || ',', '( *("([^"]|"")*" *|[^ ",][^,]*)?,)*') AS whole
    FROM delivery_lines
    WHERE lower(file_name) LIKE '%.csv' AND line_no <> 1 AND trim(line_text, ' ') <> ''
), fitting AS (
    SELECT line_id, f[1] AS loc,
           try_cast(regexp_extract(f[2], '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS day,
           try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS INT) AS days,
           try_cast(regexp_extract(f[4], '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS open_date,
           try_cast(f[5] AS DOUBLE) AS factor
    FROM split
    WHERE whole AND len(f) = 5
      AND (f[3] IS NULL OR days IS NOT NULL) AND (f[5] IS NULL OR factor IS NOT NULL)
)
SELECT line_id, fitting.line_id IS NULL AS malformed,
       repeat('0', 5 - length(loc)) || loc AS loc_num,
       date_trunc('month', day)::DATE AS month, days, open_date,
       CASE WHEN isfinite(factor) THEN factor END AS inflation_factor_ending
FROM split LEFT JOIN fitting USING (line_id)
