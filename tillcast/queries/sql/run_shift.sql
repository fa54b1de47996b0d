SELECT greatest(datediff('month', min(month), DATE '2024-12-01'), 0)::INT AS shift_rows
FROM horizon_days
