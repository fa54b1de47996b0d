WITH merged AS (
    SELECT * FROM (
        SELECT * FROM conform_history
        UNION ALL
        SELECT loc_num, month, days, open_date, inflation_factor_ending, arrived_at
        FROM loaded_lines
    )
    QUALIFY row_number() OVER (
        PARTITION BY loc_num, month
        ORDER BY loaded_at DESC, days DESC NULLS LAST, inflation_factor_ending DESC NULLS LAST,
                 open_date DESC NULLS LAST
    ) = 1
)
SELECT m.*,
       CASE
           WHEN h.loaded_at IS NULL THEN 'inserted'
           WHEN (m.days, m.open_date, m.inflation_factor_ending)
               IS DISTINCT FROM (h.days, h.open_date, h.inflation_factor_ending) THEN 'updated'
           ELSE 'unchanged'
       END AS change_kind
FROM merged m LEFT JOIN conform_history h USING (loc_num, month)
