SELECT * EXCLUDE (game_id, loaded_at) FROM stored_draws
UNION ALL
SELECT draw_date,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
       multiplier, source_line_number
FROM storable_messages WHERE topic = 'lottery-topic'
