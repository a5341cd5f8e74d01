SELECT partition_no, msg_offset, game_id, draw_date,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
       multiplier, source_line_number
FROM storable_messages LEFT JOIN publish_runs USING (run_id)
WHERE topic = 'lottery-topic' AND (run_id IS NULL OR outcome = 'committed')
