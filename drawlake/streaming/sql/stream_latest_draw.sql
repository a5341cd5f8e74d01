SELECT game_id, draw_date,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
       multiplier, source_line_number
FROM storable_messages JOIN publish_runs USING (run_id)
WHERE topic = 'lottery-topic' AND outcome = 'committed'
  AND length(draw_date) = 10 AND try_cast(draw_date AS DATE)::VARCHAR = draw_date
QUALIFY row_number() OVER (
    PARTITION BY game_id ORDER BY draw_date DESC, produced_at DESC, partition_no DESC, msg_offset DESC) = 1
