SELECT line_id, file_name, arrived_at, loc_num, month, days, open_date, inflation_factor_ending
FROM data_lines JOIN delivery_lines USING (line_id)
WHERE loc_num IS NOT NULL AND month IS NOT NULL
