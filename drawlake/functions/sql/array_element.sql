SELECT record_id, winning_numbers[1] AS first_number, winning_numbers[6] AS bonus
FROM draw_records WHERE len(winning_numbers) >= 6
