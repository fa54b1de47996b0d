SELECT file_name, arrived_at,
       count(*) FILTER (loc_num IS NOT NULL AND month IS NOT NULL) AS loaded_lines,
       count(*) FILTER (supported AND malformed IS NULL) AS skipped_lines,
       count(*) FILTER (malformed) AS malformed_lines,
       count(*) FILTER (NOT malformed AND (loc_num IS NULL OR month IS NULL)) AS keyless_lines,
       count(*) FILTER (NOT supported) AS unsupported_lines
FROM (SELECT *, regexp_matches(lower(file_name), '\.(csv|json)$') AS supported FROM delivery_lines)
LEFT JOIN data_lines USING (line_id)
GROUP BY ALL
