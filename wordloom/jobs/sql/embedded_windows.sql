SELECT seq_id, start_pos, tokens, checksum FROM windows WHERE is_complete
