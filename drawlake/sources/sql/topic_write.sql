SELECT id AS record_id, 'lottery-topic' AS topic, NULL::VARCHAR AS msg_key, value_hex
FROM encoded_records WHERE source = 'record'
