SELECT loc_num, date_forecast, reported_month, location_type_code AS concept_code, own_anchor,
       CASE WHEN own_anchor IS NOT NULL THEN month_count END AS weight
FROM inflation_anchor
JOIN conform_locations USING (loc_num, date_forecast)
JOIN (SELECT loc_num, date_forecast, count(*) AS month_count FROM horizon_days GROUP BY ALL)
    USING (loc_num, date_forecast)
