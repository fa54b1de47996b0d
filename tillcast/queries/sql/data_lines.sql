SELECT * FROM load_csv_schema UNION ALL SELECT * FROM load_json
