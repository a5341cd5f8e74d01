SELECT file_id, count(landed_at) > 0 AS listed, count(line_text) AS total_lines,
       count(*) FILTER (is_header) AS header_lines, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_good) AS good_lines, count(*) FILTER (is_data AND reason IS NULL) AS storable_lines,
       count(*) FILTER (is_data AND multiplier_field IS NOT NULL AND multiplier IS NULL) AS bad_multipliers,
       min(draw_date) FILTER (is_good) AS first_date, max(draw_date) FILTER (is_good) AS last_date
FROM parsed_lines FULL JOIN draw_files USING (file_id)
GROUP BY file_id
