SELECT DISTINCT * FROM typed_projects WHERE loc_num IS NOT NULL AND reopen >= shutdown
