SELECT partition_no, msg_offset, run_id, reason, lower(hex(msg_value)) AS value_hex
FROM decoded_messages WHERE topic = 'lottery-topic' AND reason IS NOT NULL
