-- The envelope and the nine columns of every message that gives a stored row.
SELECT topic, partition_no, msg_offset, produced_at, run_id, msg_key, msg_value, draw_date,
       numbers[1]::SMALLINT AS winning_number_1, numbers[2]::SMALLINT AS winning_number_2,
       numbers[3]::SMALLINT AS winning_number_3, numbers[4]::SMALLINT AS winning_number_4,
       numbers[5]::SMALLINT AS winning_number_5, numbers[6]::SMALLINT AS winning_number_6,
       multiplier::SMALLINT AS multiplier, source_line_number
FROM decoded_messages
WHERE reason IS NULL
