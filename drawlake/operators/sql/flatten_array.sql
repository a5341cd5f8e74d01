SELECT record_id, draw_date,
       winning_numbers[1] AS winning_number_1, winning_numbers[2] AS winning_number_2,
       winning_numbers[3] AS winning_number_3, winning_numbers[4] AS winning_number_4,
       winning_numbers[5] AS winning_number_5, winning_numbers[6] AS winning_number_6,
       multiplier, source_line_number
FROM draw_records WHERE len(winning_numbers) >= 6
