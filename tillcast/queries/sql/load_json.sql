WITH parsed AS (
    SELECT line_id, try_cast(line_text AS JSON) AS j
    FROM delivery_lines
    WHERE lower(file_name) LIKE '%.json' AND trim(line_text, ' ') <> ''
), fields AS (
    SELECT line_id, j ->> 'loc_num' AS loc_text, j ->> 'month' AS month_text,
           j ->> 'open_date' AS open_text, try_cast(j ->> 'days' AS INT) AS days,
           try_cast(j ->> 'inflation_factor_ending' AS DOUBLE) AS factor,
           coalesce(json_type(j, '$.days'), 'NULL') AS days_type,
           coalesce(json_type(j, '$.inflation_factor_ending'), 'NULL') AS factor_type
    FROM parsed
    WHERE json_type(j) = 'OBJECT'
), fitting AS (
    SELECT line_id, nullif(nullif(trim(loc_text, ' '), ''), 'null') AS loc, days, factor,
           try_cast(regexp_extract(month_text, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS day,
           try_cast(regexp_extract(open_text, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS open_date
    FROM fields
    WHERE (days_type = 'NULL' OR days_type IN ('BIGINT', 'UBIGINT') AND days IS NOT NULL)
      AND factor_type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT line_id, fitting.line_id IS NULL AS malformed,
       repeat('0', 5 - length(loc)) || loc AS loc_num,
       date_trunc('month', day)::DATE AS month, days, open_date,
       CASE WHEN isfinite(factor) THEN factor END AS inflation_factor_ending
FROM parsed LEFT JOIN fitting USING (line_id)
