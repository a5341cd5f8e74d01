SELECT file_id, byte_offset, len(tokens)::INTEGER AS token_count, array_to_string(tokens, '|') AS tokens
FROM parsed_lines WHERE is_data
