SELECT loc_num, date_forecast,
       (date_trunc('month', date_forecast) + to_months(step::INT))::DATE AS month,
       step::INT + 1 AS months_out, location_type_code, price_group
FROM (
    SELECT *, unnest(range(start_offset, months_predict)) AS step
    FROM conform_locations JOIN location_enrich USING (loc_num, date_forecast)
)
WHERE month BETWEEN month_open AND month_close
