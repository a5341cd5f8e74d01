SELECT partition_no, msg_offset, draw_date,
       numbers[1]::SMALLINT AS winning_number_1, numbers[2]::SMALLINT AS winning_number_2,
       numbers[3]::SMALLINT AS winning_number_3, numbers[4]::SMALLINT AS winning_number_4,
       numbers[5]::SMALLINT AS winning_number_5, numbers[6]::SMALLINT AS winning_number_6,
       multiplier::SMALLINT AS multiplier, source_line_number
FROM (
    SELECT partition_no, msg_offset, unhex(hex(msg_value)[11:]) AS msg_value
    FROM decoded_messages
    WHERE topic = 'lottery-topic' AND reason IS NOT NULL AND hex(msg_value) LIKE '00%'
) JOIN decoded_values USING (msg_value)
WHERE unstorable_reason IS NULL
