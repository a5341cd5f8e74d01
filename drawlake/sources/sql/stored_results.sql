SELECT draw_date,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
       multiplier, source_line_number
FROM stored_draws
