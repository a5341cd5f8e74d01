SELECT file_id, source_line_number, draw_date, array_to_string(numbers, ',') AS winning_numbers,
       multiplier::INTEGER AS multiplier
FROM parsed_lines WHERE is_good
