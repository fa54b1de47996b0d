SELECT * FROM typed_history WHERE loc_num IS NOT NULL AND month IS NOT NULL
