SELECT partition_no, msg_offset, lower(hex(msg_value)) AS value_hex FROM topic_messages WHERE topic = 'lottery-topic'
