SELECT table_name, loc_num, key_date, count(*) AS row_count, count(DISTINCT others) AS variants
FROM (
    SELECT 'sales_days_future' AS table_name, loc_num, date_forecast AS key_date,
           json_array(open_date, close_date, location_type_code, price_group) AS others
    FROM typed_requests
    UNION ALL
    SELECT 'sales_monthly', loc_num, month, json_array(days, open_date, inflation_factor_ending)
    FROM typed_history
    UNION ALL
    SELECT 'cannibalization', loc_num, month, json_array(gocf) FROM typed_cannibalization
    UNION ALL
    SELECT 'reinvest_factors', loc_num, month, json_array(factor) FROM typed_reinvest_factors
)
WHERE loc_num IS NOT NULL AND key_date IS NOT NULL
GROUP BY table_name, loc_num, key_date
HAVING row_count >= 2
