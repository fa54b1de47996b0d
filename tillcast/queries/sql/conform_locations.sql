SELECT loc_num, date_forecast, open_date, coalesce(r.close_date, DATE '2200-01-01') AS close_date,
       location_type_code, price_group, :horizon_months AS months_predict
FROM typed_requests r
WHERE loc_num IS NOT NULL AND date_forecast IS NOT NULL
  AND open_date IS NOT NULL AND location_type_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loc_num, date_forecast
    ORDER BY open_date, coalesce(r.close_date, DATE '2200-01-01'), location_type_code,
             price_group NULLS LAST
) = 1
