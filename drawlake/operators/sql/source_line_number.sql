SELECT file_id, byte_offset, source_line_number, physical_line FROM parsed_lines WHERE is_data
