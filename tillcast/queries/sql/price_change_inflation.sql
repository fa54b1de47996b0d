SELECT loc_num, date_forecast, month,
       if(date_forecast BETWEEN DATE '2024-04-02' AND DATE '2024-08-15'
          AND month >= DATE '2024-07-01', coalesce(inc, 0), 0) AS applied_inc,
       r.inflation_factor * (1 + applied_inc) AS inflation_factor
FROM rolling_inflation r
LEFT JOIN (SELECT loc_num, max(inc) AS inc FROM typed_price_changes GROUP BY ALL) USING (loc_num)
