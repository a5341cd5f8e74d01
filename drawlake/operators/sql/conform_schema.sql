SELECT record_id, 'draw_date' AS field_name, 'null' AS problem FROM draw_records WHERE draw_date IS NULL
UNION ALL
SELECT record_id, 'winning_numbers', 'null' FROM draw_records WHERE winning_numbers IS NULL
UNION ALL
SELECT record_id, 'source_line_number', 'null' FROM draw_records WHERE source_line_number IS NULL
UNION ALL
SELECT record_id, 'winning_numbers', 'null_element' FROM draw_records
WHERE list_count(winning_numbers) < len(winning_numbers)
UNION ALL
SELECT record_id, 'winning_numbers', 'too_short' FROM draw_records WHERE len(winning_numbers) < 6
UNION ALL
SELECT record_id, 'winning_numbers', 'overflow' FROM draw_records
WHERE list_max(winning_numbers[1:6]) > 32767 OR list_min(winning_numbers[1:6]) < -32768
UNION ALL
SELECT record_id, 'multiplier', 'overflow' FROM draw_records WHERE multiplier NOT BETWEEN -32768 AND 32767
