WITH cells AS (
    SELECT 'sales_days_future' AS table_name, * FROM (
        SELECT COLUMNS(* EXCLUDE raw_open_date)::VARCHAR, 1 AS weight
        FROM typed_requests UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'sales_monthly', * FROM (
        SELECT COLUMNS(* EXCLUDE loaded_at)::VARCHAR, 1 AS weight
        FROM typed_history UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'reinvestment_projects', * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight
        FROM typed_projects UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'cannibalization', * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight
        FROM typed_cannibalization UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'reinvest_factors', * FROM (
        SELECT COLUMNS(*)::VARCHAR, 1 AS weight
        FROM typed_reinvest_factors UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
), typed AS (
    SELECT *,
           CASE WHEN regexp_matches(column_name, 'date|month|shutdown|reopen')
               THEN try_cast(cell AS DATE) END AS day,
           CASE WHEN regexp_matches(column_name, 'days|gocf|factor')
               THEN try_cast(cell AS DOUBLE) END AS number
    FROM cells
)
SELECT table_name, column_name, sum(weight)::BIGINT AS row_count, count(cell) AS filled_values,
       if(count(number) > 0, count(DISTINCT number), count(DISTINCT cell)) AS distinct_values,
       min(day) AS min_date, max(day) AS max_date,
       min(number) AS min_number, max(number) AS max_number
FROM typed
GROUP BY ALL
