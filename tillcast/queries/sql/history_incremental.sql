SELECT month, count(*) AS locations, sum(days)::BIGINT AS total_days,
       median(days::DOUBLE) AS median_days, avg(inflation_factor_ending) AS mean_factor,
       if(month > DATE '2026-03-01' OR max(loaded_at) >= DATE '2026-04-20',
          DATE '2026-10-10', DATE '2026-04-20') AS written_as_of
FROM conform_history
WHERE month <= DATE '2026-08-01'
GROUP BY month
