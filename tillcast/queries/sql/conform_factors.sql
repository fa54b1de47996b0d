SELECT loc_num, month, gocf, reinvestment_factor
FROM (SELECT loc_num, month, max(gocf) AS gocf FROM typed_cannibalization GROUP BY ALL)
FULL JOIN (
    SELECT loc_num, month, max(factor) AS reinvestment_factor
    FROM typed_reinvest_factors
    GROUP BY ALL
) USING (loc_num, month)
WHERE loc_num IS NOT NULL AND month IS NOT NULL AND coalesce(gocf, reinvestment_factor) IS NOT NULL
