SELECT entity_id, pos, host, tokens FROM clean_tokens
