SELECT record_id, value_hex,
       CASE WHEN draw_date IS NULL THEN 'draw_date'
            WHEN winning_numbers IS NULL OR list_count(winning_numbers) < len(winning_numbers) THEN 'winning_numbers'
            WHEN r.source_line_number IS NULL THEN 'source_line_number' END AS missing_field
FROM draw_records r LEFT JOIN encoded_records e ON e.source = 'record' AND e.id = r.record_id
