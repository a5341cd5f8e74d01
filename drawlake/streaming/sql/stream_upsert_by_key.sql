WITH counting AS (
    SELECT * FROM storable_messages
    UNION ALL BY NAME
    SELECT * FROM topic_messages WHERE msg_value IS NULL
)
SELECT lower(hex(msg_key)) AS key_hex, msg_offset, draw_date,
       winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6,
       multiplier, source_line_number
FROM counting
WHERE topic = 'lottery-keyed' AND msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, partition_no DESC) = 1
    AND msg_value IS NOT NULL
