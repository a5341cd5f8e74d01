SELECT partition_no, msg_offset, draw_date,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
       multiplier, source_line_number
FROM storable_messages m
WHERE topic = 'lottery-topic' AND msg_offset >= (
    SELECT min(msg_offset) FROM topic_messages
    WHERE topic = m.topic AND partition_no = m.partition_no AND produced_at >= TIMESTAMP '2025-06-23 00:00:00'
)
