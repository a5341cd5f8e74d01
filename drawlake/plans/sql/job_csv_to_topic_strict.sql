SELECT file_id, if(first_bad_line IS NULL, 'published', 'failed') AS status, data_lines,
       if(first_bad_line IS NULL, data_lines, 0) AS messages, first_bad_line
FROM (
    SELECT file_id, count(source_line_number) AS data_lines,
           min(source_line_number) FILTER (NOT is_good) AS first_bad_line
    FROM parsed_lines GROUP BY file_id
)
