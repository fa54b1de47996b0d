SELECT * FROM forecast SEMI JOIN newest_requests USING (loc_num, date_forecast)
