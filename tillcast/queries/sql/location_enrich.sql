SELECT loc_num, date_forecast,
       if(day(date_forecast) < 16, -1, 0) AS start_offset,
       months_predict - start_offset AS horizon_months,
       date_trunc('month', open_date)::DATE AS month_open,
       if(close_date < date_forecast + INTERVAL 12 MONTH,
          date_trunc('month', close_date)::DATE, DATE '2200-01-01') AS month_close,
       len(list_filter(generate_series(month_open, open_date, INTERVAL 1 DAY),
                       lambda d: dayname(d) <> 'Sunday'))::INT AS days_before_open,
       len(list_filter(generate_series(close_date, last_day(close_date), INTERVAL 1 DAY),
                       lambda d: dayname(d) <> 'Sunday'))::INT AS days_after_close
FROM conform_locations
