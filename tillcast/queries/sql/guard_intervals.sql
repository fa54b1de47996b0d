SELECT *, if(reopen < shutdown, 'reversed', 'missing_date') AS reason
FROM typed_projects
WHERE shutdown IS NULL OR reopen IS NULL OR reopen < shutdown
