SELECT run_id, draw_date,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
       multiplier, source_line_number
FROM storable_messages
WHERE topic = 'lottery-topic'
QUALIFY run_id IS NULL OR row_number() OVER (PARTITION BY run_id, msg_value) = 1
