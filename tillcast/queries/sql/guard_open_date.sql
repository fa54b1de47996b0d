SELECT loc_num, date_forecast, raw_open_date,
       if(trim(raw_open_date, ' ') NOT IN ('', 'null'), 'unreadable', 'missing') AS reason
FROM typed_requests
WHERE open_date IS NULL
