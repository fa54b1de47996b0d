SELECT datediff('month', reopened, month)::INT AS months_since_reopen, count(*) AS location_months,
       avg(factor) AS mean_factor, min(factor) AS min_factor, max(factor) AS max_factor
FROM (
    SELECT f.loc_num, month, max(factor) AS factor, max(reopen) AS reopened
    FROM typed_reinvest_factors f
    LEFT JOIN conform_projects p ON p.loc_num = f.loc_num AND reopen <= last_day(month)
    WHERE f.loc_num IS NOT NULL AND month IS NOT NULL AND factor IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
