SELECT file_id, byte_offset, source_line_number, reason, line_text
FROM parsed_lines WHERE is_data AND reason IS NOT NULL
