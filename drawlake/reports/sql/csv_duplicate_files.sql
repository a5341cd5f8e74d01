WITH contents AS (SELECT file_id, list(line_text ORDER BY byte_offset) AS content FROM draw_lines GROUP BY file_id)
SELECT file_id,
       first_value(file_id) OVER (PARTITION BY content ORDER BY landed_at NULLS LAST, file_id) AS original_file_id,
       len(content) AS line_count
FROM contents LEFT JOIN draw_files USING (file_id)
QUALIFY file_id <> original_file_id
