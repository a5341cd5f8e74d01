SELECT file_id, byte_offset, array_to_string(kept_tokens, '|') AS tokens FROM parsed_lines WHERE is_data
