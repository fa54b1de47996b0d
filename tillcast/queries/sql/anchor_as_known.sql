WITH seen AS (
    SELECT a.loc_num, date_forecast, month, inflation_factor_ending
    FROM inflation_anchor a
    JOIN usable_history h
        ON h.loc_num = a.loc_num AND loaded_at < date_forecast AND month <= reported_month
    QUALIFY row_number() OVER (
        PARTITION BY a.loc_num, date_forecast, month
        ORDER BY loaded_at DESC, days DESC NULLS LAST, inflation_factor_ending DESC NULLS LAST
    ) = 1
), latest AS (
    SELECT loc_num, date_forecast, max(month) AS known_month,
           arg_max(inflation_factor_ending, month) AS known_anchor
    FROM seen
    WHERE inflation_factor_ending IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       own_anchor IS NOT NULL
           AND (known_month, known_anchor) IS DISTINCT FROM (reported_month, own_anchor)
           AS hindsight
FROM inflation_anchor LEFT JOIN latest USING (loc_num, date_forecast)
