-- The nine columns of every typed record that gives a stored row.
SELECT record_id, game_id, draw_date,
       numbers[1]::SMALLINT AS winning_number_1, numbers[2]::SMALLINT AS winning_number_2,
       numbers[3]::SMALLINT AS winning_number_3, numbers[4]::SMALLINT AS winning_number_4,
       numbers[5]::SMALLINT AS winning_number_5, numbers[6]::SMALLINT AS winning_number_6,
       multiplier::SMALLINT AS multiplier, source_line_number
FROM (SELECT *, winning_numbers AS numbers FROM draw_records)
WHERE draw_date IS NOT NULL AND source_line_number IS NOT NULL
  AND list_count(numbers) = len(numbers) AND len(numbers) >= 6
  AND list_max(numbers[1:6] || [multiplier]) <= 32767 AND list_min(numbers[1:6] || [multiplier]) >= -32768
