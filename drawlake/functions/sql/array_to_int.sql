SELECT file_id, byte_offset, array_to_string([coalesce(n::VARCHAR, 'null') FOR n IN numbers], ',') AS winning_numbers
FROM parsed_lines WHERE is_data
