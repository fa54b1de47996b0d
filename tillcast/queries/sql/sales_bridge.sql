SELECT date_forecast, year(month)::INT AS year_num,
       sum(days)::BIGINT AS total_days,
       sum(days * (inflation_factor - 1)) AS price_effect,
       sum(days * inflation_factor * gocf) AS cannibalization_effect,
       sum(days * inflation_factor * (1 + gocf) * reinvestment_factor) AS reinvestment_effect,
       sum(days * inflation_factor * (1 + gocf) * (1 + reinvestment_factor)) AS weighted_days
FROM forecast
WHERE days IS NOT NULL AND inflation_factor IS NOT NULL
GROUP BY ALL
