SELECT *, sum(violations) OVER () = 0 AS published
FROM (
    SELECT 'missing_open_date' AS rule_name, count(*) AS violations
    FROM typed_requests WHERE open_date IS NULL
    UNION ALL
    SELECT 'missing_type_code', count(*) FROM typed_requests WHERE location_type_code IS NULL
    UNION ALL
    SELECT 'reversed_project', count(*) FROM typed_projects WHERE reopen < shutdown
    UNION ALL
    SELECT 'missing_inflation', count(*) FROM forecast WHERE inflation_factor IS NULL
    UNION ALL
    SELECT 'inflation_too_high', count(*) FROM forecast WHERE inflation_factor > 10
    UNION ALL
    SELECT 'missing_days', count(*) FROM forecast WHERE days IS NULL
)
