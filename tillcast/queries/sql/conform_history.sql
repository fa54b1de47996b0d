SELECT * FROM usable_history
QUALIFY row_number() OVER (
    PARTITION BY loc_num, month
    ORDER BY loaded_at DESC, days DESC NULLS LAST, inflation_factor_ending DESC NULLS LAST,
             open_date DESC NULLS LAST
) = 1
