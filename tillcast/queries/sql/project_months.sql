SELECT loc_num, shutdown, reopen,
       (date_trunc('month', shutdown) + to_months(step::INT))::DATE AS month,
       step::INT AS month_offset, datediff('month', shutdown, reopen)::INT AS month_span
FROM (
    SELECT *, unnest(generate_series(0, datediff('month', shutdown, reopen))) AS step
    FROM conform_projects
)
