-- The nine columns of every line that gives a stored row.
SELECT file_id, draw_date,
       numbers[1]::SMALLINT AS winning_number_1, numbers[2]::SMALLINT AS winning_number_2,
       numbers[3]::SMALLINT AS winning_number_3, numbers[4]::SMALLINT AS winning_number_4,
       numbers[5]::SMALLINT AS winning_number_5, numbers[6]::SMALLINT AS winning_number_6,
       multiplier::SMALLINT AS multiplier, source_line_number
FROM parsed_lines
WHERE is_data AND reason IS NULL
