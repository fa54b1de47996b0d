WITH levels AS (
    SELECT loc_num, month, inflation_factor_ending AS level
    FROM known_actuals
    WHERE level > 0 AND level <= 10
), by_size AS (
    SELECT round_even(inc * 100, 0) AS announced_pct, count(*) AS locations, avg(inc) AS mean_inc,
           avg(july.level / june.level - 1) AS mean_growth
    FROM levels june
    JOIN levels july USING (loc_num)
    LEFT JOIN (SELECT loc_num, max(inc) AS inc FROM typed_price_changes GROUP BY ALL)
        USING (loc_num)
    WHERE june.month = DATE '2024-06-01' AND july.month = DATE '2024-07-01'
    GROUP BY ALL
)
SELECT *,
       CASE WHEN announced_pct <> 0 THEN (
           mean_growth - coalesce((SELECT mean_growth FROM by_size WHERE announced_pct IS NULL), 0)
       ) / mean_inc END AS realized_share
FROM by_size
