WITH gaps AS (
    SELECT loc_num,
           (lag(month) OVER (PARTITION BY loc_num ORDER BY month) + INTERVAL 1 MONTH)::DATE
               AS gap_start,
           (month - INTERVAL 1 MONTH)::DATE AS gap_end
    FROM known_actuals
    QUALIFY gap_start <= gap_end
)
SELECT *, datediff('month', gap_start, gap_end)::INT + 1 AS missing_months,
       NOT EXISTS (
           SELECT * FROM (SELECT DISTINCT month FROM known_actuals)
           WHERE month BETWEEN gap_start AND gap_end
       ) AS chain_wide
FROM gaps
