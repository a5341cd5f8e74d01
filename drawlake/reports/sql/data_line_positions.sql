-- The lines that a sample is drawn from, each with its relative position in its file.
SELECT file_id, byte_offset, line_text, (source_line_number - 1.5) / count(*) OVER (PARTITION BY file_id) AS position
FROM parsed_lines WHERE is_data
