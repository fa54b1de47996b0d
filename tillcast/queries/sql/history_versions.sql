WITH loads AS (
    SELECT * FROM usable_history
    QUALIFY row_number() OVER (
        PARTITION BY loc_num, month, loaded_at
        ORDER BY days DESC NULLS LAST, inflation_factor_ending DESC NULLS LAST,
                 open_date DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY loc_num, month ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1
        OR days IS DISTINCT FROM lag(days) OVER w
        OR open_date IS DISTINCT FROM lag(open_date) OVER w
        OR inflation_factor_ending IS DISTINCT FROM lag(inflation_factor_ending) OVER w
)
SELECT loc_num, month, row_number() OVER in_time::INT AS version_no,
       days, open_date, inflation_factor_ending,
       loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY loc_num, month ORDER BY loaded_at)
