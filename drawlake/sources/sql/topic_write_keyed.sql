SELECT record_id, 'lottery-keyed' AS topic, game_id || ':' || draw_date AS msg_key, value_hex
FROM draw_records JOIN encoded_records ON source = 'record' AND id = record_id
