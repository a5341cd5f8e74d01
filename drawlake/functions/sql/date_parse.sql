SELECT file_id, byte_offset, draw_day FROM parsed_lines WHERE is_data
