SELECT topic, partition_no, msg_offset, draw_date, array_to_string(numbers, ',') AS winning_numbers,
       multiplier, source_line_number
FROM decoded_messages WHERE status = 'ok'
