SELECT file_id, byte_offset, draw_date FROM parsed_lines WHERE is_data
