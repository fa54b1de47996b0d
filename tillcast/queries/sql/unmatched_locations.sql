SELECT table_name, loc_num, count(*) AS row_count
FROM (
    SELECT 'sales_monthly' AS table_name, loc_num FROM typed_history
    UNION ALL SELECT 'reinvestment_projects', loc_num FROM typed_projects
    UNION ALL SELECT 'cannibalization', loc_num FROM typed_cannibalization
    UNION ALL SELECT 'reinvest_factors', loc_num FROM typed_reinvest_factors
    UNION ALL SELECT 'price_changes', loc_num FROM typed_price_changes
) ANTI JOIN conform_locations USING (loc_num)
GROUP BY ALL
